"""Check the significance tests against textbook values and exact arithmetic, including degenerate cases."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from paystrata.operators.significance import (
    binomial_test,
    chi_square_test,
    mann_whitney_test,
)
from tests.brute_force import binomial_p_value
from tests.building import make_df, records


def run_chi_square(spark, table):
    return records(
        chi_square_test(
            make_df(spark, "cases bigint, yes bigint", table), "cases", "yes"
        )
    )[0]


def run_mann_whitney(spark, first, second, **options):
    rows = (
        [(float(value), True) for value in first]
        + [(float(value), False) for value in second]
        + [(None, True)]
    )
    samples = make_df(spark, "x double, is_first boolean", rows)
    return tuple(mann_whitney_test(samples, "x", "is_first", **options).first())


def compute_p_values(spark, cases, rate):
    result = binomial_test(make_df(spark, "n bigint, k bigint", cases), "n", "k", rate)
    return {(row.n, row.k): row.p_value for row in result.collect()}


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    chi2 = 50 * (abs(12 * 21 - 8 * 9) - 25) ** 2 / (20 * 30 * 21 * 29)
    expected = {
        "n": 50,
        "n_groups": 2,
        "chi2": chi2,
        "dof": 1,
        "p_value": math.erfc(math.sqrt(chi2 / 2)),
    }
    actual = run_chi_square(spark, [(20, 12), (30, 9), (0, 0)])
    assert actual == pytest.approx({**expected, "cramers_v": math.sqrt(chi2 / 50)})


def test_continuity_correction_clamps_deviation_at_zero(spark):
    actual = run_chi_square(spark, [(10, 5), (11, 5)])
    assert (actual["chi2"], actual["p_value"]) == (0, 1)


def test_chi_square_includes_empty_cells_and_preserves_tiny_p_values(spark):
    actual = run_chi_square(spark, [(500, 500), (500, 0), (1000, 500)])
    assert (actual["chi2"], actual["dof"]) == (pytest.approx(1000), 2)
    assert actual["p_value"] == pytest.approx(math.exp(-500), rel=1e-9, abs=0)


@pytest.mark.parametrize("table", [[], [(9, 4)], [(9, 9), (3, 3)], [(9, 0), (3, 0)]])
def test_chi_square_handles_degenerate_tables(spark, table):
    assert list(run_chi_square(spark, table).values())[2:] == [0, 0, 1, None]


def test_mann_whitney_matches_pairwise_comparison(spark):
    rng = random.Random(4)
    first = [rng.choice([0, rng.randrange(300)]) for _ in range(250)]
    second = [rng.choice([0, rng.randrange(200)]) for _ in range(310)]
    u = sum((a > b) + (a == b) / 2 for a in first for b in second)
    tie_term = sum(t**3 - t for t in Counter(first + second).values())
    z = (abs(u - 250 * 310 / 2) - 0.5) / math.sqrt(
        250 * 310 / 12 * (561 - tie_term / (560 * 559))
    )
    p_value = pytest.approx(math.erfc(z / math.sqrt(2)))
    assert run_mann_whitney(spark, first, second, rows_per_range=20) == (
        250,
        310,
        u,
        p_value,
    )


@pytest.mark.parametrize(
    ("first", "second", "wanted"),
    [
        ([8, 8], [8, 8, 8], (2, 3, 3, 1)),
        ([1, 4], [2, 3], (2, 2, 2, 1)),
        ([1], [], (1, 0, None, None)),
    ],
    ids=["all tied", "balanced", "empty sample"],
)
def test_mann_whitney_handles_tied_balanced_and_empty_samples(
    spark, first, second, wanted
):
    assert run_mann_whitney(spark, first, second) == wanted


@pytest.mark.parametrize("rate", [Fraction(1, 2), Fraction(17, 100)])
def test_binomial_test_matches_exact_fractions(spark, rate):
    cases = sorted(
        {
            (n, round(n * share))
            for n in (1, 15, 16, 40, 2500)
            for share in (0, 0.1, 0.17, 0.45, 0.5, 1)
        }
    )
    expected = {case: binomial_p_value(*case, rate) for case in cases}
    assert compute_p_values(spark, cases, float(rate)) == pytest.approx(
        expected, rel=1e-10, abs=1e-300
    )


def test_binomial_test_matches_normal_approximation_for_ten_billion_trials(spark):
    trials, excess = 10**10, 100_000
    (p_value,) = compute_p_values(spark, [(trials, trials // 2 + excess)], 0.5).values()
    assert p_value == pytest.approx(
        math.erfc((excess - 0.5) / math.sqrt(trials / 2)), rel=1e-7
    )


@pytest.mark.parametrize("rate", [0.0, 1.0])
def test_binomial_test_handles_rate_of_zero_or_one(spark, rate):
    assert compute_p_values(spark, [(5, int(5 * rate))], rate) == {(5, 5 * rate): 1}
