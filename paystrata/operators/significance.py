"""Statistical significance tests with counting and ranking distributed on Spark."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from paystrata.functions.distributions import (
    binomial_log_pmf,
    chi_square_sf,
    two_sided_normal_p_value,
)
from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.ranks import ROWS_PER_RANGE, with_prefix_sum
from paystrata.sources.scratch import materialize

# Outcomes whose probability is within this factor of the observed outcome's are treated as equally likely.
_LIKELIHOOD_TOLERANCE = 1 + 1e-7
# By Hoeffding's inequality, outcomes more than _TAIL_CUTOFF * sqrt(trials) from the mean have a
# total probability below the smallest positive double.
_TAIL_CUTOFF = 20
_OUTCOMES_PER_BLOCK = 4096


def chi_square_test(
    groups_df: DataFrame,
    trials: str,
    successes: str,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run Pearson's chi-square test of independence between group and a binary outcome.

    ``groups_df`` is the contingency table, with one row per group and a bounded number of groups. Always
    returns one row with ``n, n_groups, chi2, dof, p_value, cramers_v`` and any ``extra_aggs`` over the
    groups. Yates' correction is applied to 2x2 tables. With only one group or one outcome the test is
    degenerate: ``dof`` and ``chi2`` are 0, ``p_value`` is 1 and ``cramers_v`` is null.
    """
    contingency_df = with_exprs(
        groups_df.filter(f"{trials} > 0"),
        _rate=f"sum({successes}) OVER () / sum({trials}) OVER ()",
        _correction="if(count(*) OVER () = 2, 0.5D, 0D)",
    )
    deviation = f"greatest(abs({successes} - {trials} * _rate) - _correction, 0D)"
    stats_df = contingency_df.agg(
        *aliased_exprs(
            **(extra_aggs or {}),
            n=f"coalesce(sum({trials}), 0)",
            n_groups="count(*)",
            chi2=f"sum(try_divide(pow({deviation}, 2), {trials} * _rate * (1 - _rate)))",
            dof="if(max(_rate) > 0 AND max(_rate) < 1, count(*) - 1, 0)",
        )
    )
    return with_exprs(
        stats_df,
        chi2="if(dof = 0, 0D, chi2)",
        p_value=f"if(dof = 0, 1D, {chi_square_sf('chi2', 'dof')})",
        cramers_v="if(dof = 0, NULL, sqrt(chi2 / n))",
    )


def mann_whitney_test(
    rows: DataFrame,
    value: str,
    in_first_sample: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test comparing rows that match ``in_first_sample`` with the rest.

    Always returns one row with ``n1, n2, u_statistic, p_value``, where U is for the first sample. The p-value
    uses the normal approximation with tie and continuity corrections. Nulls are ignored, and an empty sample
    gives a null statistic and p-value. Only distinct values are ranked, so large numbers of ties add no cost.
    """
    value_counts_df = rows.groupBy(*aliased_exprs(value=value)).agg(
        *aliased_exprs(
            n1=f"count_if({in_first_sample})",
            n2=f"count(*) - count_if({in_first_sample})",
        )
    )
    value_counts_df = materialize(value_counts_df, "values").filter("value IS NOT NULL")
    stats_df = with_prefix_sum(
        value_counts_df, ["value"], "n2", "n2_below", rows_per_range
    ).agg(
        *aliased_exprs(
            n1="coalesce(sum(n1), 0)",
            n2="coalesce(sum(n2), 0)",
            u="sum(n1 * (n2_below + n2 / 2))",
            ties="sum(pow(n1 + n2, 3) - (n1 + n2))",
            n_values="count(*)",
        )
    )
    n_pairs = "(double(n1) * n2)"
    n = "double(n1 + n2)"
    z = f"((abs(u - {n_pairs} / 2) - 0.5D) / sqrt({n_pairs} / 12 * ({n} + 1 - ties / ({n} * ({n} - 1)))))"
    return stats_df.selectExpr(
        "n1",
        "n2",
        f"if({n_pairs} > 0, u, NULL) AS u_statistic",
        f"CASE WHEN {n_pairs} = 0 THEN NULL WHEN n_values = 1 THEN 1D ELSE {two_sided_normal_p_value(z)} END AS p_value",
    )


def binomial_test(
    groups_df: DataFrame, trials: str, successes: str, rate: float
) -> DataFrame:
    """Add the exact two-sided binomial ``p_value`` against ``rate``. Rows of ``groups_df`` must be distinct.

    The p-value is the total probability of all outcomes no more likely than the observed one. Outcomes
    are generated in blocks and aggregated map-side, so only one row per group is shuffled, and the
    cost for a large group grows only with the square root of its trial count.
    """
    if not 0 < rate < 1:
        return with_exprs(groups_df, p_value="1D")
    mean = f"{trials} * {literal(rate)}"
    max_deviation = f"{_TAIL_CUTOFF} * sqrt({trials})"
    bounds_df = with_exprs(
        groups_df,
        _cutoff=f"{binomial_log_pmf(successes, trials, rate)} + {literal(math.log(_LIKELIHOOD_TOLERANCE))}",
        _first=f"greatest(floor({mean} - {max_deviation}), 0)",
        _last=f"least(ceil({mean} + {max_deviation}), {trials})",
    )
    blocks_df = with_exprs(
        bounds_df, _block=f"explode(sequence(_first, _last, {_OUTCOMES_PER_BLOCK}))"
    )
    outcomes_df = with_exprs(
        blocks_df,
        _outcome=f"explode(sequence(_block, least(_block + {_OUTCOMES_PER_BLOCK - 1}, _last)))",
    )
    log_pmf_df = with_exprs(
        outcomes_df, _log_mass=binomial_log_pmf("_outcome", trials, rate)
    )
    p_value = "least(sum(if(_log_mass <= _cutoff, exp(_log_mass), 0D)), 1D)"
    return log_pmf_df.groupBy(*groups_df.columns).agg(*aliased_exprs(p_value=p_value))


def with_significance(results_df: DataFrame, alpha: float) -> DataFrame:
    """Add a ``significant`` flag for ``p_value < alpha``, which is false when the p-value is null."""
    return with_exprs(
        results_df, significant=f"coalesce(p_value < {literal(alpha)}, false)"
    )
