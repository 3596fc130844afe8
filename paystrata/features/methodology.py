"""Methodology, assumptions and reliability metrics for each trait and proxy."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paystrata.features.traits import TRAITS, trait_reliability
from paystrata.functions.sql import literal, stack_rows
from paystrata.sources.storage import records

METHODOLOGY_SCHEMA = """attributes array<struct<
    attribute: string, feature_name: string, n_users: bigint, indicators: string, cronbach_alpha: double,
    mean_correlation: double, reliable: boolean, coverage: double, methodology: string, assumption: string>>"""

_TRAIT_STATS = ("indicators", "cronbach_alpha", "mean_correlation", "reliable")
_TRAIT_METHOD = "The percentile among all users of the mean of the standardised indicators; a minus sign negates one."
_TRAIT_ASSUMPTIONS = {
    "openness": "Curious people spread their purchases over many categories and merchants.",
    "conscientiousness": "Orderly people pay at steady intervals, mostly for essentials, and seldom fail to.",
    "extraversion": "Sociable people spend on going out, on weekends and in several cities.",
    "agreeableness": "Easy-going people rate kindly, return to the same merchants and attach few notes.",
    "neuroticism": "Anxious people ask for more refunds, and their ratings and amounts vary more.",
}
_BASELINE_GRADING_NOTE = "graded by how far their number exceeds what the whole population's habits would give."
# Maps each proxy to its (methodology, assumption).
_PROXIES = {
    "gender_lean": (
        "The difference between the standardised shares of purchases in two sets of retail categories.",
        "Stereotypes about shopping hold on average. It says nothing about anyone's identity.",
    ),
    "age_bracket": (
        "25 to 45 with any school payment, or else 18 to 24 with any university payment.",
        "Parents pay school fees, and students pay their own tuition.",
    ),
    "education": (
        "In tertiary education if the user has paid a university.",
        "The payer is the one who studies.",
    ),
    "home_city": (
        "The city with most of the user's payments, graded by its share of them.",
        "People pay most often where they live, and the recorded location is the payer's.",
    ),
    "work_location": (
        "The city with most weekday purchases if that is not the home city, and otherwise the home city.",
        "Weekday purchases are made near the workplace.",
    ),
    "working_status": (
        "A regular income if the user has enough purchases, many around payday and not too many on weekends.",
        "Spending follows a salary that is paid at the turn of the month.",
    ),
    "marital_family": (
        "A family if the user has paid a school, is a loyalty member and mostly stays in one city.",
        "Settled households with children behave so. Marital status itself is never observed.",
    ),
    "health_care_signal": (
        f"Purchases at pharmacies, {_BASELINE_GRADING_NOTE}",
        "They reflect the household's own needs.",
    ),
    "homeowner_signal": (
        f"Purchases of hardware and furniture, {_BASELINE_GRADING_NOTE}",
        "Tenants buy these less often.",
    ),
    "parental_signal": (
        f"Payments to schools, {_BASELINE_GRADING_NOTE}",
        "People pay for their own children.",
    ),
    "vehicle_signal": (
        f"Purchases of fuel, {_BASELINE_GRADING_NOTE}",
        "People fill a vehicle that is theirs.",
    ),
    "income": (
        "High for mostly paying by card and top-third spend, low for no card and bottom-third spend, else medium.",
        "Card use and the size of purchases rise with income, and this wallet shows typical spending.",
    ),
    "industry": (
        "Not estimated, because payments show where money is spent and not where it is earned.",
        "No field of a payment tells anything about the payer's employer.",
    ),
}
_PROXIES_WITHOUT_CONFIDENCE = {"income": "income_proxy_tier", "industry": None}
# Additional data required to estimate each attribute that has no proxy.
_DATA_NEEDED = {
    "industry": "An occupation that users state themselves, or salary payments that name the employer."
}


def build_feature_metadata(users: DataFrame) -> dict[str, Any]:
    """Return the dimensions of the materialized user table and each trait's indicators and reliability."""
    traits = records(trait_reliability(users))
    for trait in traits:
        signs = TRAITS[trait["trait"]]
        trait["indicators"] = ",".join(
            name if sign > 0 else f"-{name}" for name, sign in signs.items()
        )
    return {
        "n_users": users.count(),
        "n_features": len(users.columns) - 1,
        "trait_reliability": traits,
    }


def feasibility(spark: SparkSession) -> DataFrame:
    """Return each ``attribute`` that has no proxy, with the ``reason`` and the ``data_needed`` to estimate it."""
    rows = [
        map(literal, (name, _PROXIES[name][0], data_needed))
        for name, data_needed in _DATA_NEEDED.items()
    ]
    return spark.sql(
        f"SELECT {stack_rows(['attribute', 'reason', 'data_needed'], rows)}"
    )


def methodology(
    metadata: Mapping[str, Any], coverage: Iterable[Mapping[str, Any]]
) -> dict[str, Any]:
    """Build the report section on the unvalidated heuristics from ``build_feature_metadata`` and ``proxy_coverage``."""
    shares = {(row["section"], row["item"]): row["share"] for row in coverage}

    def build_entry(
        attribute: str,
        feature: str | None,
        method: str,
        assumption: str,
        stats: Mapping,
    ) -> dict[str, Any]:
        return {
            "attribute": attribute,
            "feature_name": feature,
            "n_users": metadata["n_users"],
            **{name: stats.get(name) for name in _TRAIT_STATS},
            "coverage": shares.get(("coverage", feature)),
            "methodology": method,
            "assumption": assumption,
        }

    reliability = {trait["trait"]: trait for trait in metadata["trait_reliability"]}
    trait_entries = [
        build_entry(name, f"{name}_score", _TRAIT_METHOD, assumption, reliability[name])
        for name, assumption in _TRAIT_ASSUMPTIONS.items()
    ]
    proxy_entries = [
        build_entry(
            name,
            _PROXIES_WITHOUT_CONFIDENCE.get(name, f"{name}_confidence"),
            method,
            assumption,
            {},
        )
        for name, (method, assumption) in _PROXIES.items()
    ]
    tier_shares = {
        tier: share
        for (section, tier), share in shares.items()
        if section == "income_tier"
    }
    return {
        "attributes": trait_entries + proxy_entries,
        "income_tier_shares": tier_shares,
    }
