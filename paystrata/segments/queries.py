"""Segmentation queries over a directory of input tables.

Queries that profile segments load the saved model from its two tables in the same directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paystrata.dataset import Dataset
from paystrata.features import proxies
from paystrata.features.behaviour import behaviour_columns, user_features
from paystrata.features.payments import add_purchase_features
from paystrata.features.traits import INDICATORS, TRAIT_COLUMNS, add_trait_scores
from paystrata.operators.concurrency import run_concurrently
from paystrata.operators.moments import correlations, principal_components
from paystrata.plans.merge import apply_pulls
from paystrata.profiling.blanks import pending_classes
from paystrata.segments import labels, profiles, scaling, splits, training
from paystrata.segments.history import SegmentHistory
from paystrata.segments.model import SegmentModel
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import materialize, create_scratch_folder


def impute_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 15 clustering inputs per user, replacing nulls and infinities with exact medians."""
    users = _load_model_inputs(spark, data_dir, settings)
    return scaling.impute(
        users, scaling.compute_fill_values(users, settings.segmentation.inputs)
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the standardised feature matrix used to cluster users."""
    users = _load_model_inputs(spark, data_dir, settings)
    return scaling.Scaling.fit(users, settings.segmentation).matrix(users)


def kmeans_segments(
    spark: SparkSession, data_dir: str, k: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all users into ``k`` segments, keeping the best of ten K-Means initialisations by default."""
    return training.cluster_users(
        _load_model_inputs(spark, data_dir, settings), k, settings.segmentation
    )


def select_k(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare candidate values of k (3 to 6 by default) by inertia and silhouette score."""
    users = _load_model_inputs(spark, data_dir, settings)
    fitted_scaling = scaling.Scaling.fit(users, settings.segmentation)
    return training.compare_segment_counts(users, fitted_scaling, settings.segmentation)


def pca_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project users onto the first two principal components of the clustering inputs, for plotting segments."""
    return principal_components(
        feature_matrix(spark, data_dir, settings),
        "user_id",
        settings.segmentation.inputs,
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations of the raw numeric clustering inputs to identify redundant features."""
    numeric_columns = [
        name for name in settings.segmentation.inputs if name != "loyalty_member"
    ]
    users = Dataset.in_folder(spark, data_dir, settings).users(numeric_columns)
    return correlations(users, numeric_columns).toDF(
        "feature_a", "feature_b", "n_users", "correlation"
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each user to a segment using the saved model, without refitting."""
    model, users = _load_model_and_users(spark, data_dir, settings)
    return model.score(users).selectExpr("user_id", "segment_id", "sq_distance")


def refit_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the saved model, write it to ``output_dir`` and return each user's previous and new segment."""
    saved_model, users = _load_model_and_users(spark, data_dir, settings)
    refitted_model, n_iterations = saved_model.refit(users, settings.segmentation)
    refitted_model.save(spark, output_dir or create_scratch_folder(spark, "model"))
    previous = (
        saved_model.score(users)
        .drop("sq_distance")
        .withColumnRenamed("segment_id", "previous_segment_id")
    )
    return refitted_model.score(previous).selectExpr(
        "user_id",
        "previous_segment_id",
        "segment_id",
        "sq_distance",
        f"{n_iterations} AS n_rounds",
    )


def segment_silhouette(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute silhouette scores for a deterministic sample of users (5,000 by default)."""
    model, users = _load_model_and_users(spark, data_dir, settings)
    return training.compute_silhouettes(users, model, settings.segmentation)


def get_segment_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the persona label of each non-empty segment."""
    model, users = _load_model_and_users(spark, data_dir, settings)
    return labels.label_segments(
        model.score(users), scaling.compute_fill_values(users, labels.LABEL_INPUTS)
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count user transitions between segments after the later pulls resolve pending payments."""
    dataset = Dataset.in_folder(spark, data_dir, settings)

    def build_updated_user_features() -> DataFrame:
        payments = add_purchase_features(
            apply_pulls(dataset.raw, dataset.table("later_pulls"), settings.cleaning),
            settings,
        )
        return user_features(payments, settings.segmentation.inputs, settings)

    jobs = {
        "before": partial(_load_model_and_users, spark, data_dir, settings),
        "after": build_updated_user_features,
    }
    results = run_concurrently(spark, jobs)
    model, users_before = results["before"]
    return profiles.segment_migration(
        model.score(users_before), model.score(results["after"])
    )


def backfill_segment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill month-end snapshots of each user's inputs and segment. Months before ``since`` are left unchanged."""
    history = SegmentHistory(
        spark, output_dir or create_scratch_folder(spark, "outputs"), settings
    )
    model = SegmentModel.load(spark, data_dir, settings.segmentation)
    return history.backfill(
        Dataset.in_folder(spark, data_dir, settings).payments(), model, since
    )


def attach_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each payment with its user's segment."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments()
    payment_columns = (
        "transaction_id",
        "user_id",
        "transaction_date",
        "transaction_status_clean",
        "net_amount",
    )
    return labels.attach_segments(
        payments.selectExpr(*payment_columns),
        _materialize_user_segments(spark, data_dir, settings),
    )


def segment_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank labelled segments by size and report their mean purchase amount."""
    return profiles.segment_overview(_load_labelled_users(spark, data_dir, settings))


def segment_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's size and the means of its clustering inputs and numeric profile columns."""
    numeric_columns = settings.segmentation.profile_numbers
    inputs = settings.segmentation.inputs
    return profiles.segment_means(
        *_load_profile_inputs(
            spark, data_dir, settings, numeric_columns, filled=inputs
        ),
        numeric_columns,
    )


def segment_top_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the three most frequent values of each profile attribute per segment."""
    attributes = settings.segmentation.profile_attributes
    users, _ = _load_profile_inputs(spark, data_dir, settings, attributes)
    return profiles.top_values(users, attributes)


def segment_over_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the heuristic proxies that are overrepresented in each segment relative to all users."""
    users, _ = _load_profile_inputs(
        spark, data_dir, settings, proxies.SENSITIVE_COLUMNS
    )
    return profiles.overrepresented_proxies(users)


def segment_personas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's top city, income tier and payment profile, overrepresented proxies and purchase means."""
    users, fill_values = _load_profile_inputs(
        spark, data_dir, settings, profiles.PERSONA_COLUMNS, filled=labels.LABEL_INPUTS
    )
    return profiles.segment_personas(users, fill_values)


def segment_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the main business metrics per segment, with the sample size of each."""
    return splits.segment_rates(
        _load_labelled_users(spark, data_dir, settings, splits.RATE_INPUTS)
    )


def top_categories_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's top two category groups by purchase count."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments(categories=True)
    return splits.get_top_categories(
        payments, _materialize_user_segments(spark, data_dir, settings)
    )


def segment_mix_by_loyalty(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the segment distribution separately for loyalty members and non-members."""
    return splits.compute_mix_by_loyalty(
        _load_labelled_users(spark, data_dir, settings)
    )


def segment_pending_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of users in each segment whose payments are all pending."""
    classes = pending_classes(
        Dataset.in_folder(spark, data_dir, settings).raw, settings.cleaning
    )
    return splits.compute_pending_overlap(
        _load_labelled_users(spark, data_dir, settings), classes
    )


def segment_purchase_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distribution of purchase counts per segment, to identify rates based on few purchases."""
    return splits.compute_purchase_distribution(
        _load_labelled_users(spark, data_dir, settings)
    )


def _load_model_inputs(
    spark: SparkSession, data_dir: str, settings: Settings, more: Iterable[str] = ()
) -> DataFrame:
    return Dataset.in_folder(spark, data_dir, settings).users(
        [*settings.segmentation.inputs, *more], stored=True
    )


def _load_model_and_users(
    spark: SparkSession, data_dir: str, settings: Settings, more: Iterable[str] = ()
) -> tuple[SegmentModel, DataFrame]:
    jobs = {
        "model": partial(SegmentModel.load, spark, data_dir, settings.segmentation),
        "users": partial(
            _load_model_inputs, spark, data_dir, settings, [*labels.LABEL_INPUTS, *more]
        ),
    }
    results = run_concurrently(spark, jobs)
    return results["model"], results["users"]


def _load_labelled_users(
    spark: SparkSession, data_dir: str, settings: Settings, more: Iterable[str] = ()
) -> DataFrame:
    model, users = _load_model_and_users(spark, data_dir, settings, more)
    return _name_segments(model, users, labels.LABEL_INPUTS).assign(users)


def _load_profile_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    columns: Sequence[str],
    filled: Sequence[str] = (),
) -> tuple[DataFrame, Mapping[str, float]]:
    """Return labelled users with the requested ``columns``, and the medians of the inputs listed in ``filled``.

    Traits and proxies are computed only if a requested column depends on them.
    """
    add_sensitive_proxies = partial(
        proxies.add_telling_proxies, proxies=settings.proxies
    )
    steps = [
        (TRAIT_COLUMNS, INDICATORS, add_trait_scores),
        (proxies.SENSITIVE_COLUMNS, proxies.SENSITIVE_INPUTS, add_sensitive_proxies),
        (("income_proxy_tier",), proxies.INCOME_INPUTS, proxies.add_income_tier),
        (proxies.LOCATION_COLUMNS, proxies.LOCATION_INPUTS, proxies.add_home_and_work),
    ]
    profiles.require_columns(
        columns, behaviour_columns(settings) + TRAIT_COLUMNS + proxies.PROXY_COLUMNS
    )
    required_steps = [
        (inputs, step)
        for outputs, inputs, step in steps
        if not set(outputs).isdisjoint(columns)
    ]
    base_columns = [name for name in columns if name in behaviour_columns(settings)]
    model, users = _load_model_and_users(
        spark,
        data_dir,
        settings,
        base_columns + [name for inputs, _ in required_steps for name in inputs],
    )
    jobs = {
        "segments": partial(
            _name_segments,
            model,
            users,
            list(dict.fromkeys([*filled, *labels.LABEL_INPUTS])),
        ),
        "users": partial(
            reduce, DataFrame.transform, [step for _, step in required_steps], users
        ),
    }
    results = run_concurrently(spark, jobs)
    return results["segments"].assign(results["users"]), {
        name: results["segments"].fills[name] for name in filled
    }


def _name_segments(
    model: SegmentModel, users: DataFrame, filled: Sequence[str]
) -> labels.LabeledSegments:
    return labels.LabeledSegments.among(
        users, model, scaling.compute_fill_values(users, filled)
    )


def _materialize_user_segments(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return materialize(
        _load_labelled_users(spark, data_dir, settings).selectExpr(
            *labels.USER_SEGMENT_COLUMNS
        ),
        "segments",
    )
