"""Tests for clustering against NumPy references, and for the saved model and segment labels on synthetic users."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from paystrata.operators import kmeans
from paystrata.operators.moments import correlations, principal_components
from paystrata.operators.silhouette import sampled_silhouettes
from paystrata.operators.vectors import cluster_sums, squared_distances
from paystrata.segments.labels import LABEL_INPUTS, label_segments
from paystrata.segments.model import SegmentModel
from paystrata.segments.scaling import InputScaling, Scaling
from paystrata.settings import DEFAULTS, SegmentationSettings
from tests import brute_force
from tests.building import column, make_df, index_by_key
from tests.comparing import Expected, assert_same_rows
from tests.results import get_executed_plan

INPUTS = list(DEFAULTS.segmentation.inputs)


def index_by_user(table):
    return table.to_pandas().set_index("user_id", verify_integrity=True).sort_index()


def make_points(spark, vectors):
    return make_df(
        spark,
        "n bigint, vector array<double>",
        enumerate(np.asarray(vectors, float).tolist()),
    )


def fit(points, ks, **options):
    return kmeans.fit_kmeans(
        points,
        "n",
        ks,
        n_starts=4,
        seed=1,
        max_iterations=300,
        tolerance=1e-4,
        **options,
    )


@pytest.fixture(scope="module")
def matrix(expected):
    return index_by_user(expected["feature_matrix"])


def test_five_segment_inertia_is_close_to_best_of_ten_reference_runs(results, matrix):
    actual = index_by_user(results["kmeans_segments"])
    points = matrix.to_numpy()
    assert actual.index.equals(matrix.index) and set(actual.segment_id) == set(range(5))
    distances = brute_force.squared_distances(
        points, matrix.groupby(actual.segment_id).mean().to_numpy()
    )
    assert (distances.argmin(axis=1) == actual.segment_id).mean() >= 0.99
    np.testing.assert_allclose(
        actual.sq_distance, distances[range(len(actual)), actual.segment_id], atol=1e-9
    )
    assert actual.sq_distance.sum() <= 1.1 * brute_force.best_inertia(points, 5)


def test_select_k_reports_correct_inertia_and_silhouette(results, matrix):
    rows = results["select_k"].sort_by("k").to_pylist()
    points = matrix.to_numpy()
    assert [(row["k"], len(row["centres"])) for row in rows] == [
        (k, k) for k in (3, 4, 5, 6)
    ]
    assert [row for row in rows if row["is_selected"]] == [
        max(rows, key=lambda row: row["silhouette"])
    ]
    for row in rows:
        distances = brute_force.squared_distances(points, np.array(row["centres"]))
        assert row["inertia"] == pytest.approx(distances.min(axis=1).sum(), rel=1e-9)
        assert row["inertia"] <= 1.1 * brute_force.best_inertia(points, row["k"])
        population_silhouette = brute_force.silhouettes(
            points, distances.argmin(axis=1)
        ).mean()
        assert row["silhouette"] == pytest.approx(population_silhouette, abs=0.05)


def test_segment_stage_uses_selected_model_and_applies_label_rules(
    results, matrix, data_dir
):
    (centres,) = [
        row["centres"] for row in results["select_k"].to_pylist() if row["is_selected"]
    ]
    nearest = brute_force.squared_distances(
        matrix.to_numpy(), np.array(centres)
    ).argmin(axis=1)
    np.testing.assert_array_equal(
        index_by_user(results["segment_users"]).segment_id, nearest
    )
    reference = Expected(data_dir)
    reference["score_saved_model"] = results["segment_users"].select(
        ["user_id", "segment_id"]
    )
    assert_same_rows(results["segment_users"], reference["labelled_users"])


def test_refit_matches_lloyd_iterations_from_saved_centres(results, expected):
    values = (
        expected["model_inputs"]
        .to_pandas()
        .pivot(index="user_id", columns="feature", values="value")[INPUTS]
    )
    scaling = (
        expected.query("FROM model_scaling")
        .to_pandas()
        .set_index("feature")
        .loc[INPUTS]
    )
    imputed = values.fillna(scaling.fill_value)
    imputed["avg_net_amount"] = np.log1p(imputed.avg_net_amount.clip(lower=0))
    points = ((imputed - scaling["shift"]) / scaling.spread).to_numpy()
    saved_centres = expected.query("FROM model_centres ORDER BY segment_id").to_pandas()
    centres, n_iterations = brute_force.run_lloyd_kmeans(
        points, saved_centres[INPUTS].to_numpy()
    )

    actual = index_by_user(results["refit_saved_model"])
    distances = brute_force.squared_distances(points, centres)
    assert set(actual.n_rounds) == {n_iterations}
    np.testing.assert_array_equal(
        actual.previous_segment_id,
        index_by_user(expected["score_saved_model"]).segment_id,
    )
    np.testing.assert_array_equal(
        actual.segment_id, saved_centres.segment_id[distances.argmin(axis=1)]
    )
    np.testing.assert_allclose(actual.sq_distance, distances.min(axis=1), atol=1e-9)


def test_silhouettes_are_exact_within_sample(results, expected, matrix):
    actual = index_by_user(results["segment_silhouette"])
    assert len(actual) == min(5000, len(matrix))
    np.testing.assert_array_equal(
        actual.segment_id,
        index_by_user(expected["score_saved_model"]).segment_id[actual.index],
    )
    expected_scores = brute_force.silhouettes(
        matrix.loc[actual.index].to_numpy(), actual.segment_id.to_numpy()
    )
    np.testing.assert_allclose(actual.silhouette, expected_scores, atol=1e-9)


def test_pca_projection_matches_svd(results, matrix):
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    actual = index_by_user(results["pca_projection"])
    for number, component in enumerate(components[:2], 1):
        signed_component = component * np.sign(component[np.abs(component).argmax()])
        np.testing.assert_allclose(
            actual[f"pc{number}"], matrix @ signed_component, atol=1e-8
        )
        explained_ratio = singular_values[number - 1] ** 2 / (singular_values**2).sum()
        np.testing.assert_allclose(actual[f"explained_ratio_{number}"], explained_ratio)


def test_kmeans_recovers_synthetic_clusters_and_single_outlier(spark, monkeypatch):
    rng = np.random.default_rng(6)
    sizes = {(0, 1): 1500, (2, -1): 1000, (-4, -1): 500}
    clusters = [rng.normal(centre, 0.1, (size, 2)) for centre, size in sizes.items()]
    points = make_points(spark, np.vstack([*clusters, [[300, 300]]]))
    direct_fit = fit(points, [4])[4]
    assert direct_fit.sizes.tolist() == [1500, 1000, 500, 1]
    np.testing.assert_allclose(
        direct_fit.means[:3], [cluster.mean(axis=0) for cluster in clusters]
    )

    monkeypatch.setattr(kmeans, "_MAX_DIRECT_PARTITIONS", 0)
    np.testing.assert_allclose(
        fit(points.repartition(3), [4])[4].centres, direct_fit.centres
    )


def test_kmeans_finds_unique_point_among_duplicates(spark):
    points = make_points(spark, [[-1.0]] * 1000 + [[1.0]] * 1000 + [[0.0]])
    assert sorted(fit(points, [3])[3].sizes) == [1, 1000, 1000]
    with pytest.raises(ValueError, match="at least 4 distinct"):
        fit(points, [3], min_distinct=4)


def test_every_restart_converges_on_full_dataset_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(12_000, 4))
        + 3 * rng.normal(size=(4, 4))[rng.integers(4, size=12_000)]
    )
    converge, runs = kmeans._converge, []
    monkeypatch.setattr(
        kmeans, "_converge", lambda *args: runs.extend(converge(*args)) or runs[-4:]
    )
    first_fit, second_fit = (
        fit(make_points(spark, vectors).repartition(n_partitions), [4])[4]
        for n_partitions in (2, 5)
    )

    assert [(run.sizes.sum(), run.movement <= 1e-4) for run in runs] == [
        (12_000, True)
    ] * 8
    assert first_fit.inertia == pytest.approx(min(run.inertia for run in runs))
    assert first_fit.inertia <= 1.1 * brute_force.best_inertia(vectors, 4)
    first_labels, second_labels, nearest_mean = (
        brute_force.squared_distances(vectors, centres).argmin(axis=1)
        for centres in (first_fit.centres, second_fit.centres, first_fit.means)
    )
    assert (first_labels == second_labels).all() and (
        first_labels == nearest_mean
    ).mean() >= 0.99


def test_silhouette_handles_singletons_identical_points_and_single_cluster(spark):
    points = make_points(spark, [[0], [0], [0], [3]])
    sample = index_by_key(
        sampled_silhouettes(
            points, "n", ["n DIV 3", "greatest(n, 1)", "7"], size=10, seed=1
        ),
        "n",
    )
    assert [sample[n]["silhouettes"] for n in range(4)] == [[1, 0, None]] * 3 + [
        [0, 0, None]
    ]


def test_constant_columns_have_zero_projection_and_null_correlation(spark):
    rows = [(1, 0.1, 0.7, 1.0), (2, 0.1, 0.7, 2.0), (3, 0.1, 0.7, np.inf)]
    df = make_df(spark, "n bigint, a double, b double, c double", rows)
    assert {
        tuple(row)[1:] for row in principal_components(df, "n", ["a", "b"]).collect()
    } == {(0, 0, None, None)}
    assert set(map(tuple, correlations(df, ["a", "c"]).collect())) == {
        ("a", "a", 3, None),
        ("a", "c", 2, None),
        ("c", "a", 2, None),
        ("c", "c", 2, 1),
    }


def test_scaling_imputes_finite_median_and_zeroes_constant_columns(spark):
    rows = [
        ("a", 1.0, None, True),
        ("b", 3.0, None, True),
        ("c", np.inf, np.inf, True),
        ("d", None, None, True),
    ]
    users = make_df(
        spark, "user_id string, lift double, empty double, member boolean", rows
    )
    scaling = Scaling.fit(
        users, SegmentationSettings(inputs=("lift", "empty", "member"))
    )
    assert scaling.fills == {"lift": 2, "empty": 0, "member": 1}
    actual = [tuple(row)[1:] for row in scaling.matrix(users).collect()]
    np.testing.assert_allclose(
        actual, [(-(2**0.5), 0, 0), (2**0.5, 0, 0), (0, 0, 0), (0, 0, 0)]
    )


def test_model_load_preserves_scores_and_rejects_missing_inputs(spark, tmp_path):
    scaling = Scaling(
        (
            InputScaling("spend", 0.0, True, 1.0, 0.5),
            InputScaling("fixed", 0.0, False, 9.0, 0.0),
        )
    )
    model = SegmentModel(
        scaling, (2, 5, 8), np.array([[-3.0, 0.0], [-1.0, 0.0], [4.0, 0.0]])
    )
    model.save(spark, str(tmp_path))
    segmentation = SegmentationSettings(inputs=("spend", "fixed"), log_inputs=())
    loaded = SegmentModel.load(spark, str(tmp_path), segmentation)

    users = make_df(
        spark,
        "spend double, fixed double",
        [(None, 1.0), (-5.0, 2.0), (1.0, 3.0), (50.0, np.inf)],
    )
    assert loaded.score(users).collect() == model.score(users).collect()
    assert column(loaded.score(users), "segment_id") == [2, 2, 5, 8]
    with pytest.raises(ValueError, match=r"lacks the inputs \['age'\]"):
        SegmentModel.load(
            spark, str(tmp_path), replace(segmentation, inputs=("spend", "age"))
        )


def test_segment_filter_is_not_pushed_down_into_distance_expression(spark, data_dir):
    users = spark.range(3).selectExpr(*(f"id AS {name}" for name in INPUTS))
    plan = get_executed_plan(
        SegmentModel.load(spark, data_dir)
        .score(users)
        .select("segment_id")
        .where("segment_id = 1")
    )
    distance_lines = [line for line in plan.splitlines() if "pow(" in line.lower()]
    assert distance_lines and not any("Filter" in line for line in distance_lines)


@pytest.mark.parametrize(
    ("means", "wanted"),
    [
        ([(5, 10, 2, 9, 0.1)], ["Champions"]),
        ([(5, 10, 2, 9, 0.1)] * 2, ["Champions", "At-Risk"]),
        (
            [(6, 40, 2, 9, 0.7), (1, 3, 1, 60, 0.9), (25, 90, 3, 1, 0.8)],
            ["Bargain", "At-Risk", "Champions"],
        ),
        (
            [(5, 10, 2, 9, 0.1)] * 6,
            ["Champions", "At-Risk", "Bargain", "New", "Regular", "Regular"],
        ),
    ],
    ids=["alone", "tied", "each name once", "all tied"],
)
def test_labels_are_assigned_in_order_without_replacement(spark, means, wanted):
    schema = ", ".join(
        ["segment_id bigint", *(f"{name} double" for name in LABEL_INPUTS)]
    )
    users = make_df(
        spark, schema, [(segment, *values) for segment, values in enumerate(means)]
    )
    labelled = index_by_key(
        label_segments(users, dict.fromkeys(LABEL_INPUTS, 0.0)), "segment_id"
    )
    assert [
        labelled[segment]["segment_label"].split()[0] for segment in range(len(means))
    ] == wanted


@pytest.mark.parametrize(
    ("origin", "most_measured"),
    [(0.0, 10), (1e9, 1_001)],
    ids=["standardised", "far out"],
)
def test_cluster_assignment_is_exact_and_recomputes_distances_only_for_near_ties(
    monkeypatch, origin, most_measured
):
    centres = origin + np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 3.0]])
    block = origin + np.c_[np.random.default_rng(0).normal(size=(2, 1_000)), [0.0, 0.0]]
    distances = squared_distances(block, centres)
    recomputed_counts = []

    def squared_distances_spy(points, others):
        recomputed_counts.append(points.shape[1])
        return squared_distances(points, others)

    monkeypatch.setattr(
        "paystrata.operators.vectors.squared_distances", squared_distances_spy
    )
    terms = [*block, np.ones(1_001), distances.min(axis=0)]
    expected_sums = np.column_stack(
        [np.bincount(distances.argmin(axis=0), term) for term in terms]
    )
    np.testing.assert_allclose(cluster_sums(block, centres), expected_sums, rtol=1e-12)
    assert sum(recomputed_counts) <= most_measured
