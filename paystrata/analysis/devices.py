"""Payment metrics by operating system and user coverage by minimum supported Android version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.ranks import with_prefix_sum
from paystrata.settings import DEFAULTS, AnalysisSettings
from paystrata.sources.scratch import materialize


def os_performance(payments: DataFrame) -> DataFrame:
    """Compute buyer count, revenue and failure rate (over all payments) for each OS with a valid purchase."""
    os_metrics = payments.groupBy("os_family").agg(
        *aliased_exprs(
            n_users="count(DISTINCT if(is_valid_purchase, user_id, NULL))",
            gmv="coalesce(sum(if(is_valid_purchase, net_amount, NULL)), 0D)",
            failure_rate="count_if(is_failed) / count(*)",
            n_valid="count_if(is_valid_purchase AND os_family IS NOT NULL)",
        )
    )
    return os_metrics.filter("n_valid > 0").drop("n_valid")


def os_version_coverage(
    payments: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Compute the share of Android users covered by each minimum major version.

    ``coverage`` counts a user once per version used, so it can exceed 1. Because it accumulates towards
    older versions, ``recommended_min_version`` is always the oldest. To choose a minimum version, use
    ``distinct_coverage``, which counts each user once at their highest version, and
    ``highest_version_meeting_target``.
    """
    user_versions = payments.selectExpr("user_id", "os_major").dropna().distinct()
    latest_versions = user_versions.groupBy("user_id").agg(
        *aliased_exprs(os_major="max(os_major)", is_newest="true")
    )
    version_counts = (
        with_exprs(user_versions, is_newest="false")
        .union(latest_versions)
        .groupBy("os_major")
        .agg(
            *aliased_exprs(
                n_users="count_if(NOT is_newest)", n_newest="count_if(is_newest)"
            )
        )
    )
    ranked = version_counts = materialize(
        with_exprs(version_counts, age="-os_major"), "versions"
    )
    n_android = literal(version_counts.selectExpr("sum(n_newest)").first()[0])
    for share_column, count_column in {
        "coverage": "n_users",
        "distinct_coverage": "n_newest",
    }.items():
        ranked = with_exprs(
            with_prefix_sum(ranked, ["age"], count_column, share_column),
            **{share_column: f"({share_column} + {count_column}) / {n_android}"},
        )
    version_coverage = materialize(ranked, "versions")
    target = literal(analysis.os_coverage_target)
    min_version, max_version = version_coverage.selectExpr(
        f"min(if(coverage >= {target}, os_major, NULL))",
        f"max(if(distinct_coverage >= {target}, os_major, NULL))",
    ).first()
    return version_coverage.selectExpr(
        "os_major",
        "n_users",
        "coverage",
        f"double({literal(min_version)}) AS recommended_min_version",
        "distinct_coverage",
        f"double({literal(max_version)}) AS highest_version_meeting_target",
    )
