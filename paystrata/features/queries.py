"""Queries that compute user features, trait scores and proxies from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.dataset import Dataset
from paystrata.features import behaviour, dictionary, population, proxies, traits
from paystrata.features.user_table import complete_user_table, user_table_inputs
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import create_scratch_folder
from paystrata.sources.storage import OutputStore


def user_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's payment volume, tenure and recency."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.ACTIVITY_FEATURES
    )


def user_burstiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's payment cadence, from regular (-1) to bursty (approaching 1)."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        ["n_gaps", *behaviour.CADENCE_FEATURES]
    )


def user_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the total, mean, exact median, maximum and variation of each user's net purchase amounts."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.MONETARY_FEATURES
    )


def user_diversity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the category and merchant diversity of each user's purchases."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.DIVERSITY_FEATURES
    )


def user_category_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's purchase shares by category group and for the social and essential category codes."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.category_share_columns(settings)
    )


def user_geography(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's primary payment location and number of distinct locations."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.GEOGRAPHY_FEATURES
    )


def user_payment_promo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's payment method mix, discount usage and loyalty membership."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.PAYMENT_PROMO_FEATURES
    )


def user_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-user metrics for failures, refunds, ratings and notes."""
    return Dataset.in_folder(spark, data_dir, settings).users(
        behaviour.QUALITY_FEATURES
    )


def user_time_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's purchase activity on weekends, around payday and during the holiday week."""
    return Dataset.in_folder(spark, data_dir, settings).users(behaviour.TIMING_FEATURES)


def user_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's primary OS, device and version, and whether they ever used a legacy OS."""
    return Dataset.in_folder(spark, data_dir, settings).users(behaviour.DEVICE_FEATURES)


def trait_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return five heuristic personality proxies per user, as raw scores and percentiles."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        traits.INDICATORS, stored=True
    )
    return traits.add_trait_scores(users).selectExpr("user_id", *traits.TRAIT_COLUMNS)


def trait_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the internal consistency of each personality proxy's indicators."""
    return traits.trait_reliability(
        Dataset.in_folder(spark, data_dir, settings).users(
            traits.INDICATORS, stored=True
        )
    )


def category_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's purchase counts in six lifestyle categories, tiered against the population baseline."""
    users = Dataset.in_folder(spark, data_dir, settings).users(proxies.SIGNAL_INPUTS)
    return proxies.add_category_signals(users).selectExpr(
        "user_id", *proxies.SIGNAL_COLUMNS
    )


def home_work_location(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a heuristic home and work city per user, each with a confidence tier."""
    users = Dataset.in_folder(spark, data_dir, settings).users(proxies.LOCATION_INPUTS)
    return proxies.add_home_and_work(users).selectExpr(
        "user_id", *proxies.LOCATION_COLUMNS
    )


def income_tier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a heuristic income tier per user, with the underlying credit card share and spend percentile."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        proxies.INCOME_INPUTS, stored=True
    )
    return proxies.add_income_tier(users)


def gender_lean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an exploratory gender lean per user; it relies on retail stereotypes and does not indicate identity."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        proxies.GENDER_LEAN_INPUTS, stored=True
    )
    return proxies.add_gender_lean(users).selectExpr(
        "user_id", "lean_score", "n_supporting", *proxies.GENDER_LEAN_COLUMNS
    )


def life_stage_proxies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return heuristic age, education, working-status and family proxies per user."""
    users = proxies.add_category_signals(
        Dataset.in_folder(spark, data_dir, settings).users(proxies.LIFE_STAGE_INPUTS)
    )
    return proxies.add_life_stage(users, settings.proxies).selectExpr(
        "user_id", *proxies.LIFE_STAGE_COLUMNS
    )


def build_user_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full user table: 60 behavioural features, 10 trait columns and 27 proxy columns per user."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        user_table_inputs(settings), stored=True
    )
    return complete_user_table(users, settings)


def feature_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the group, description, type and null rate of each user column, read back from the published CSV."""
    store = OutputStore(spark, create_scratch_folder(spark, "dictionary"))
    dictionary.publish(
        store, "dictionary", build_user_features(spark, data_dir, settings), settings
    )
    return store.read_csv("dictionary", dictionary.DICTIONARY_SCHEMA)


def population_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return feature medians and population shares across all users."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        population.POPULATION_INPUTS, stored=True
    )
    return population.population_summary(users)


def proxy_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the user coverage of each demographic proxy and the base rates of its values."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        proxies.PROXY_INPUTS, stored=True
    )
    return population.proxy_coverage(proxies.add_proxies(users, settings.proxies))
