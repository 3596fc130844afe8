"""Probability distribution functions for significance tests, evaluated in the JVM.

Spark SQL has no gamma or error function, so the two tail probabilities call Apache Commons Math, which
ships with every Spark distribution. They are evaluated on a single aggregated row.
"""

from __future__ import annotations

import math

from paystrata.functions.sql import literal

_COMMONS_MATH_SPECIAL_PACKAGE = "org.apache.commons.math3.special"

# ln(n!) minus Stirling's formula for n = 1..15, where the asymptotic series is not yet accurate.
_SMALL_STIRLING_ERRORS = [
    math.lgamma(n + 1) - (n * math.log(n) - n + math.log(2 * math.pi * n) / 2)
    for n in range(1, 16)
]


def chi_square_sf(statistic: str, dof: str) -> str:
    """Build an expression for the chi-square survival function, P(X >= statistic). Requires ``dof`` >= 1."""
    return f"double(java_method('{_COMMONS_MATH_SPECIAL_PACKAGE}.Gamma', 'regularizedGammaQ', {dof} / 2D, {statistic} / 2D))"


def two_sided_normal_p_value(z: str) -> str:
    """Build an expression for 2 P(Z >= z) under the standard normal distribution, capped at 1."""
    return f"least(double(java_method('{_COMMONS_MATH_SPECIAL_PACKAGE}.Erf', 'erfc', {z} / sqrt(2D))), 1D)"


def binomial_log_pmf(successes: str, trials: str, rate: float) -> str:
    """Build an expression for ln P(X = successes). ``rate`` must be strictly between 0 and 1.

    Uses the saddle-point expansion from Loader, "Fast and Accurate Computation of Binomial
    Probabilities" (2000). Subtracting log-factorials would lose most of the precision for large counts.
    """
    failures = f"({trials} - {successes})"
    return f"""CASE
        WHEN {successes} = 0 THEN {trials} * {literal(math.log1p(-rate))}
        WHEN {successes} = {trials} THEN {trials} * {literal(math.log(rate))}
        ELSE {_stirling_error(trials)} - {_stirling_error(successes)} - {_stirling_error(failures)}
            - {_deviance(successes, f"({trials} * {literal(rate)})")}
            - {_deviance(failures, f"({trials} * {literal(1 - rate)})")}
            - ln(2 * pi() * {successes} * {failures} / {trials}) / 2
        END"""


def _stirling_error(n: str) -> str:
    series = f"(1D / 12 - (1D / 360 - (1D / 1260 - 1D / 1680 / pow({n}, 2)) / pow({n}, 2)) / pow({n}, 2)) / {n}"
    lookup = f"element_at({literal(_SMALL_STIRLING_ERRORS)}, int({n}))"
    return f"if({n} <= {len(_SMALL_STIRLING_ERRORS)}, {lookup}, {series})"


def _deviance(observed: str, expected: str) -> str:
    return f"({observed} * log1p(({observed} - {expected}) / {expected}) - ({observed} - {expected}))"
