"""Demographic proxies inferred from purchase locations and categories.

Payments contain no demographic data. All proxies are unvalidated heuristics, so nearly every estimate
has a confidence tier. Use them to describe groups, never to make decisions about individuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, safe_divide
from paystrata.operators.moments import compute_scales
from paystrata.operators.ranks import percentile_ranks
from paystrata.settings import DEFAULTS, SIGNAL_NAMES, ProxySettings

# Inputs (user features and measures) and output columns of each transformation.
SIGNAL_INPUTS = tuple(
    f"{scope}n_{name}"
    for name in ("valid", *SIGNAL_NAMES)
    for scope in ("", "overall_")
)
SIGNAL_COLUMNS = tuple(
    f"{name}_signal_{suffix}"
    for name in SIGNAL_NAMES
    for suffix in ("count", "confidence")
)
LOCATION_INPUTS = (
    "primary_city",
    "primary_city_share",
    "is_multi_city",
    "weekday_cities",
)
LOCATION_COLUMNS = (
    "home_city_estimate",
    "home_city_confidence",
    "work_location_estimate",
    "work_location_confidence",
)
INCOME_INPUTS = ("avg_net_amount", "credit_card_share")
SPEND_PERCENTILE = {"spend_percentile": "avg_net_amount"}
GENDER_LEAN_INPUTS = ("n_valid", "n_female_lean", "n_male_lean")
GENDER_LEAN_COLUMNS = ("gender_lean_signal", "gender_lean_confidence")
LIFE_STAGE_INPUTS = (
    *SIGNAL_INPUTS,
    "payday_share",
    "weekend_share",
    "loyalty_member",
    "primary_city_share",
)
LIFE_STAGE_COLUMNS = (
    "age_bracket_estimate",
    "age_bracket_confidence",
    "education_signal",
    "education_confidence",
    "working_status_estimate",
    "working_status_confidence",
    "marital_family_proxy",
    "marital_family_confidence",
)
SENSITIVE_INPUTS = GENDER_LEAN_INPUTS + LIFE_STAGE_INPUTS
SENSITIVE_COLUMNS = SIGNAL_COLUMNS + GENDER_LEAN_COLUMNS + LIFE_STAGE_COLUMNS
PROXY_INPUTS = LOCATION_INPUTS + INCOME_INPUTS + SENSITIVE_INPUTS
PROXY_COLUMNS = (
    *SIGNAL_COLUMNS,
    *LOCATION_COLUMNS,
    "income_proxy_tier",
    *GENDER_LEAN_COLUMNS,
    *LIFE_STAGE_COLUMNS,
)

_STUDENT_AGE = "18-24 (student-leaning)"
_PARENT_AGE = "25-45 (parent-leaning)"

# Proxy values that imply a personal attribute, mapped to the columns that contain them.
SENSITIVE_VALUES = {
    "likely_in_tertiary_education": "education_signal",
    "likely_employed_regular_income": "working_status_estimate",
    "family_proxy_likely": "marital_family_proxy",
    "female_lean": "gender_lean_signal",
    "male_lean": "gender_lean_signal",
    _STUDENT_AGE: "age_bracket_estimate",
    _PARENT_AGE: "age_bracket_estimate",
}


def add_category_signals(users: DataFrame) -> DataFrame:
    """Add each lifestyle signal's purchase count and its confidence tier relative to the population baseline.

    Up to 1.5 times the expected count is low confidence and up to 3 times is medium. The comparison is
    cross-multiplied in decimals to avoid rounding errors when a count falls exactly on a threshold.
    """
    exprs = {}
    for name in SIGNAL_NAMES:
        observed = (
            f"cast(n_{name} AS decimal(15)) * cast(overall_n_valid AS decimal(15))"
        )
        expected = (
            f"cast(n_valid AS decimal(15)) * cast(overall_n_{name} AS decimal(15))"
        )
        exprs[f"{name}_signal_count"] = f"n_{name}"
        exprs[f"{name}_signal_confidence"] = f"""CASE WHEN n_{name} = 0 THEN 'none'
            WHEN {observed} <= 1.5 * {expected} THEN 'low'
            WHEN {observed} <= 3 * {expected} THEN 'medium' ELSE 'high' END"""
    return with_exprs(users, **exprs)


def add_home_and_work(users: DataFrame) -> DataFrame:
    """Estimate home as the most frequent payment city, and work as the top weekday purchase city if it differs."""
    is_commuter = "is_multi_city AND weekday_cities.top != primary_city"
    weekday_tier = _tier_expr(
        "weekday_cities.top_rows / weekday_cities.n_rows", high=0.7, medium=0.5
    )
    return with_exprs(
        users,
        home_city_estimate="primary_city",
        home_city_confidence=_tier_expr("primary_city_share", high=0.8, medium=0.5),
        work_location_estimate=f"if({is_commuter}, weekday_cities.top, primary_city)",
        work_location_confidence=f"""CASE WHEN {is_commuter} THEN {weekday_tier}
            WHEN is_multi_city AND weekday_cities.n_rows = 0 THEN 'none' ELSE 'low' END""",
    )


def add_income_tier(users: DataFrame) -> DataFrame:
    """Add an income tier based on credit card usage and average spend.

    High means mostly card payments and top-third spend; low means no card payments and bottom-third spend.
    Also adds ``spend_percentile`` if the column is missing.
    """
    return with_exprs(
        (
            users
            if "spend_percentile" in users.columns
            else percentile_ranks(users, "user_id", SPEND_PERCENTILE)
        ),
        income_proxy_tier="""CASE WHEN credit_card_share > 0.5D AND spend_percentile >= 0.66D THEN 'high'
            WHEN credit_card_share = 0 AND spend_percentile <= 0.33D THEN 'low' ELSE 'medium' END""",
    )


def add_gender_lean(users: DataFrame) -> DataFrame:
    """Add an exploratory gender lean from stereotyped retail categories; it does not indicate anyone's identity.

    ``lean_score`` is the difference between two standardised purchase shares. Mean centring assigns a lean
    even to users with no purchases in either category set, and a single purchase can produce a strong lean;
    both cases have confidence ``none``.
    """
    shares = {
        gender: safe_divide(f"n_{gender}_lean", "n_valid")
        for gender in ("female", "male")
    }
    scales = compute_scales(users, shares, sample=True)
    female_z, male_z = (
        scales[gender].standardize(share) for gender, share in shares.items()
    )
    scored = with_exprs(
        users,
        lean_score=f"{female_z} - {male_z}",
        n_supporting="n_female_lean + n_male_lean",
    )
    return with_exprs(
        scored,
        gender_lean_signal="""CASE WHEN abs(lean_score) < 1e-12 THEN 'neutral'
            WHEN lean_score > 0 THEN 'female_lean' ELSE 'male_lean' END""",
        gender_lean_confidence=f"""CASE WHEN n_supporting >= 2 THEN {_tier_expr("abs(lean_score)", high=1.5, medium=0.5)}
            WHEN n_supporting = 1 AND abs(lean_score) < 0.5D THEN 'low' ELSE 'none' END""",
    )


def add_life_stage(
    users: DataFrame, proxies: ProxySettings = DEFAULTS.proxies
) -> DataFrame:
    """Add the age, education, working-status and family proxies. Requires the category signal columns."""
    is_parent = "parental_signal_count > 0"
    is_student = "student_signal_count > 0"
    is_active = f"n_valid >= {proxies.working_min_purchases}"
    is_salaried = f"""{is_active} AND payday_share >= {literal(proxies.working_min_payday_share)}
        AND weekend_share <= {literal(proxies.working_max_weekend_share)}"""
    has_family = f"{is_parent} AND loyalty_member AND primary_city_share >= {literal(proxies.family_min_city_share)}"
    return with_exprs(
        users,
        age_bracket_estimate=f"""CASE WHEN {is_parent} THEN {literal(_PARENT_AGE)}
            WHEN {is_student} THEN {literal(_STUDENT_AGE)} ELSE 'unknown_adult' END""",
        age_bracket_confidence=f"if({is_parent}, parental_signal_confidence, student_signal_confidence)",
        education_signal=f"if({is_student}, 'likely_in_tertiary_education', 'no_signal')",
        education_confidence="student_signal_confidence",
        working_status_estimate=f"""CASE WHEN {is_salaried} THEN 'likely_employed_regular_income'
            WHEN {is_active} THEN 'irregular_or_unknown' ELSE 'insufficient_signal' END""",
        working_status_confidence=f"if({is_salaried}, 'low', 'none')",
        marital_family_proxy=f"if({has_family}, 'family_proxy_likely', 'no_signal')",
        marital_family_confidence=f"if({has_family}, 'low', 'none')",
    )


def add_telling_proxies(
    users: DataFrame, proxies: ProxySettings = DEFAULTS.proxies
) -> DataFrame:
    """Add the proxy columns that contain ``SENSITIVE_VALUES`` and the category signals they depend on."""
    return add_life_stage(add_category_signals(add_gender_lean(users)), proxies)


def add_proxies(
    users: DataFrame, proxies: ProxySettings = DEFAULTS.proxies
) -> DataFrame:
    """Add all ``PROXY_COLUMNS`` to a materialized user DataFrame containing ``PROXY_INPUTS``."""
    return add_home_and_work(add_income_tier(add_telling_proxies(users, proxies)))


def _tier_expr(value: str, high: float, medium: float) -> str:
    return f"""CASE WHEN {value} >= {literal(high)} THEN 'high'
        WHEN {value} >= {literal(medium)} THEN 'medium' ELSE 'low' END"""
