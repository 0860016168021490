"""Tests for association, distribution and ROC statistics against hand-computed or brute-force values."""

import math
import random
import statistics

import pytest

from earshot.operators import association
from earshot.operators.distribution import (
    Distribution,
    population_stability_index,
    summarize,
)
from earshot.operators.reshape import null_counts
from earshot.operators.roc import roc_auc, approximate_roc_auc
from earshot.session import create_local_df
from tests.helpers import collect_by_key, pairwise_auc


@pytest.mark.parametrize(
    ("table", "chi_square", "cramers_v"),
    [
        ([[20, 10], [10, 20]], 5.4, 0.272599),
        ([[10, 0], [0, 10]], 16.2, 0.894117),
        ([[10, 0], [5, 5], [0, 10]], 20, 0.786796),
        ([[5, 5], [5, 5]], 0, 0),
        ([[5, 5]], 0, None),
        ([[1, 0], [0, 1], [1, 0]], 3, None),
        ([], 0, None),
        ([[2 * 10**12, 10**12], [10**12, 2 * 10**12]], 6e12 / 9, 1 / 3),
    ],
)
def test_chi_square_and_cramers_v(spark, table, chi_square, cramers_v):
    counts = [(a, b, n) for a, row in enumerate(table) for b, n in enumerate(row) if n]
    df = create_local_df(
        spark, [*counts, (None, 1, 9), (0, None, 9)], "a int, b int, count bigint"
    )
    pairs = [("a", "b")]
    contingency_df = association.build_contingency_tables(df, pairs, weight="count")
    (actual,) = association.compute_association_statistics(
        contingency_df, pairs
    ).collect()
    assert actual.chi_square == pytest.approx(chi_square)
    assert actual.cramers_v == pytest.approx(cramers_v, abs=1e-6)


def make_distribution(spark, *values):
    return Distribution.of(
        create_local_df(spark, [[value] for value in values], "x double"), "x"
    )


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    counts = collect_by_key(
        make_distribution(spark, 0.0, 0.25, 0.5, 1.0, None).histogram(20), "bin", "n"
    )
    assert counts == {
        bin_index: int(bin_index in (0, 5, 10, 19)) for bin_index in range(20)
    }


def test_density_uses_scotts_bandwidth(spark):
    density_df = make_distribution(spark, 0.0, 0.25, 0.5, 1.0).density(
        points=3, bins=20
    )
    midpoint = collect_by_key(density_df, "point", "x", "density", "scaled_density")[1]
    assert midpoint == pytest.approx((0.5, 0.723738, 0.723738 * 4 / 20), abs=1e-6)


def test_constant_values_yield_centered_histogram_and_empty_density(spark):
    distribution = make_distribution(spark, 0.25, 0.25)
    assert collect_by_key(distribution.histogram(2), "bin_start", "n") == {
        -0.25: 0,
        0.25: 2,
    }
    assert distribution.density(200, 20).isEmpty()


def test_all_null_input_yields_empty_histogram_and_density(spark):
    distribution = make_distribution(spark, None)
    assert (
        distribution.histogram(20).isEmpty() and distribution.density(200, 20).isEmpty()
    )


def test_summary_is_exact(either_way):
    rng = random.Random(4)
    groups = {
        "large and far from zero": [1e9 + rng.random() for _ in range(800)],
        "tied": [float(rng.randrange(3)) for _ in range(51)],
        "pair": [1.0, 4.0],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    df = create_local_df(
        either_way, [*rows, ("one", 2.0), ("none", None)], "key string, x double"
    )
    stat_columns = "n", "nulls", "mean", "stddev", "minimum", "median", "maximum"
    actual = collect_by_key(summarize(df, ["key"], "x"), "key", *stat_columns)
    assert actual.pop("none") == (0, 1, None, None, None, None, None)
    assert actual.pop("one") == (1, 0, 2.0, None, 2.0, 2.0, 2.0)
    for name, xs in groups.items():
        assert actual[name][4:] == (min(xs), statistics.median(xs), max(xs))
        moments = len(xs), 1, statistics.mean(xs), statistics.stdev(xs)
        assert actual[name][:4] == pytest.approx(moments)


def make_scored_groups() -> dict[str, list[tuple[float, int]]]:
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(6000)]
    return {
        "by hand": [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)],
        "one class": [(0.1, 1), (0.2, 1)],
        "distinct": [(rng.lognormvariate(label, 9), label) for label in labels],
        "mostly tied": [
            (float(rng.random() < 0.1 + label / 5), label) for label in labels
        ],
        "reversed": [(-float(label), label) for label in labels[:9]],
    }


def make_scores_df(spark):
    rows = [
        (name, *row) for name, group in make_scored_groups().items() for row in group
    ]
    return create_local_df(spark, rows, "key string, score double, label int")


def test_auc_matches_brute_force_pairwise_auc(either_way):
    actual = collect_by_key(
        roc_auc(make_scores_df(either_way), ["key"], "score", "label"), "key", "auc"
    )
    expected = {
        name: pairwise_auc(group) for name, group in make_scored_groups().items()
    }
    assert actual["by hand"] == 0.875 and actual == pytest.approx(expected, abs=1e-12)


def test_approximate_auc_is_within_error_bound(spark):
    approx_df = approximate_roc_auc(
        make_scores_df(spark), ["key"], "score", "label", quantiles=500
    )
    expected = {
        name: pairwise_auc(group) for name, group in make_scored_groups().items()
    }
    assert collect_by_key(approx_df, "key", "approx_auc") == pytest.approx(
        expected, abs=2 / 500
    )


def test_psi_is_zero_for_identical_distribution_and_bins_nulls_separately(either_way):
    samples = {"base": [1, 1, 2, 2], "copy": [2, 1, 2, 1], "moved": [2, 2, 2, None]}
    rows = [(name, "f", value) for name, values in samples.items() for value in values]
    df = create_local_df(either_way, rows, "part string, feature string, x int")
    actual = collect_by_key(
        population_stability_index(df, ["feature"], "x", "part", "base"), "part", "psi"
    )
    proportions = [
        ((a + 0.5) / 5.5, (b + 0.5) / 5.5) for a, b in [(0, 2), (3, 2), (1, 0)]
    ]
    expected_psi = sum((a - b) * math.log(a / b) for a, b in proportions)
    assert actual == pytest.approx({"copy": 0, "moved": expected_psi})


def test_null_counts_include_nan_but_not_empty_values(spark):
    rows = [(float("nan"), "", []), (None, None, None), (1.0, "a", ["b"])]
    df = create_local_df(
        spark, rows, "number double, `odd.name` string, list array<string>"
    )
    counts = collect_by_key(null_counts(df), "column_name", "null_count", "total")
    assert counts == {"number": (2, 3), "odd.name": (1, 3), "list": (1, 3)}
