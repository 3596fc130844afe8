"""Five personality proxies derived from spending behaviour.

These are unvalidated heuristics. ``trait_reliability`` measures the internal consistency of each trait's
indicators. Traits are used to profile segments, never as segmentation inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, stack_rows
from paystrata.operators.moments import compute_scales
from paystrata.operators.quantiles import column_medians
from paystrata.operators.ranks import percentile_ranks

# Indicator features for each trait: +1 if a higher value raises the score, -1 if it lowers it.
TRAITS = {
    "openness": {"category_entropy": 1, "n_categories": 1, "merchant_diversity": 1},
    "conscientiousness": {
        "burstiness": -1,
        "failure_rate": -1,
        "essential_share": 1,
        "payday_share": -1,
    },
    "extraversion": {"social_share": 1, "weekend_share": 1, "n_cities": 1},
    "agreeableness": {"avg_rating": 1, "merchant_repeat_ratio": 1, "notes_share": -1},
    "neuroticism": {"refund_rate": 1, "rating_std": 1, "cv_net_amount": 1},
}
INDICATORS = tuple(name for indicators in TRAITS.values() for name in indicators)
TRAIT_COLUMNS = tuple(
    f"{trait}_{suffix}" for trait in TRAITS for suffix in ("raw", "score")
)

MIN_RELIABLE_ALPHA = 0.5

# The only indicators that can be null.
_NULLABLE_INDICATORS = ("avg_rating", "cv_net_amount")
# When standardised indicators cancel exactly, the residual variance from rounding error is far below this threshold.
_VARIANCE_EPSILON = 1e-20


def add_trait_scores(
    users: DataFrame, also_rank: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``<trait>_raw``, the mean of the signed standardised indicators, and its percentile ``<trait>_score``.

    ``users`` should be materialized. ``also_rank`` specifies extra percentile ranks to compute in the same shuffle.
    """
    raw = {
        f"{trait}_raw": f"({' + '.join(terms)}) / {len(terms)}"
        for trait, terms in _signed_z_scores(users).items()
    }
    rank_columns = {f"{trait}_score": f"{trait}_raw" for trait in TRAITS}
    ranked = percentile_ranks(
        with_exprs(users, **raw), "user_id", {**rank_columns, **(also_rank or {})}
    )
    return with_exprs(
        ranked, **{f"{trait}_score": f"100 * {trait}_score" for trait in TRAITS}
    )


def trait_reliability(users: DataFrame) -> DataFrame:
    """Return one row per trait with Cronbach's alpha and the mean correlation between its indicators.

    The variance of a sum of k standardised indicators is k plus their k(k - 1) correlations, so both
    statistics can be derived from variances alone. The correlation is null if an indicator is constant.
    """
    rows = []
    for trait, terms in _signed_z_scores(users).items():
        n_varying = " + ".join(f"int(min({term}) < max({term}))" for term in terms)
        rows.append(
            (
                literal(trait),
                str(len(terms)),
                n_varying,
                f"var_samp({' + '.join(terms)})",
            )
        )
    variances = users.selectExpr(
        stack_rows(["trait", "k", "n_varying", "sum_variance"], rows)
    )
    alpha = f"if(sum_variance > {literal(_VARIANCE_EPSILON)}, k / (k - 1) * (1 - n_varying / sum_variance), NULL)"
    return variances.selectExpr(
        "trait",
        "k AS n_indicators",
        f"{alpha} AS cronbach_alpha",
        "if(n_varying = k, (sum_variance - k) / (k * (k - 1)), NULL) AS mean_correlation",
        f"coalesce({alpha} >= {literal(MIN_RELIABLE_ALPHA)}, false) AS reliable",
    )


def _signed_z_scores(users: DataFrame) -> dict[str, list[str]]:
    """Build signed z-score expressions per trait, using median imputation and the sample standard deviation."""
    medians = dict(
        column_medians(users, {name: name for name in _NULLABLE_INDICATORS}).collect()
    )
    imputed = {
        name: f"coalesce({name}, {literal(medians.get(name))})" for name in INDICATORS
    }
    scales = compute_scales(users, imputed, sample=True)
    return {
        trait: [
            f"{sign} * {scales[name].standardize(imputed[name])}"
            for name, sign in indicators.items()
        ]
        for trait, indicators in TRAITS.items()
    }
