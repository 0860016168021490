"""Tests for rank-based selection and exact-size sampling."""

import math
import random
from collections import Counter

import pytest

from earshot.operators.sampling import sample_at_most, sample_fraction
from earshot.operators.selection import first_per_key, nth_lowest, top_k_by_score
from earshot.plans import loading
from earshot.session import create_local_df
from earshot.sources.stored import read_all_plays
from tests.helpers import collect_by_key, collect_records


def test_nth_lowest_in_clustered_values_with_extreme_outliers(spark):
    values = [
        -(2**63),
        -5,
        *range(10**12, 10**12 + 3000),
        *range(2**40, 2**50, 2**39),
        2**63 - 1,
    ]
    shuffled = random.Random(3).sample(values, len(values))
    df = create_local_df(spark, [[value] for value in shuffled], "value bigint")
    for n in (1, 2, 1500, 4000, len(values)):
        assert nth_lowest(df, ["value"], n).value == sorted(values)[n - 1]
    with pytest.raises(ValueError, match="no row number"):
        nth_lowest(df, ["value"], len(values) + 1)


def test_top_k_breaks_ties_by_code_point(spark):
    scores = [
        ("\U0001f3a7", 1.0),
        ("\uffee", 1.0),
        ("a", 1.0),
        ("B", 1.0),
        ("z", 2.0),
        ("", 0.0),
    ]
    ranked_df = top_k_by_score(
        create_local_df(spark, scores, "name string, score double"), "score", "name", 4
    )
    assert collect_by_key(ranked_df, "rank", "name") == {
        1: "z",
        2: "B",
        3: "a",
        4: "\uffee",
    }


def test_first_per_key_preserves_nulls_in_first_row(spark):
    rows = [("a", "2", 5), ("a", "10", None), ("b", "3", 7)]
    df = create_local_df(spark, rows, "key string, file string, value int")
    first_df = first_per_key(df, ["key"], "file", count_as="n")
    assert collect_by_key(first_df, "key", "file", "value", "n") == {
        "a": ("10", None, 2),
        "b": ("3", 7, 1),
    }


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(5, 0.5, 2), (7, 0.5, 4), (1, 0.25, 0), (0, 0.5, 0), (9, 1, 9)],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, rows, fraction, size):
    assert sample_fraction(spark.range(rows), "id", fraction, seed=1).count() == size


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(5000)

    def sample_ids(input_df, seed):
        return {
            row["id"]
            for row in collect_records(sample_at_most(input_df, "id", 1234, seed))
        }

    assert len(sample_ids(df, 1)) == 1234
    assert (
        sample_ids(df, 1)
        == sample_ids(df.orderBy(-df.id).repartition(3), 1)
        != sample_ids(df, 2)
    )


def test_invalid_sample_sizes_are_rejected(spark):
    with pytest.raises(ValueError, match="fraction"):
        sample_fraction(spark.range(3), "id", 1.5, seed=1)
    with pytest.raises(ValueError, match="negative"):
        sample_at_most(spark.range(3), "id", -1, seed=1)


def test_training_sample_has_unbiased_quarter_of_train_and_all_test_plays(
    spark, sample_dir
):
    all_plays = collect_records(read_all_plays(spark, sample_dir))
    sample = collect_records(loading.sample_training_plays(spark, sample_dir))
    source_counts = Counter(play["source"] for play in all_plays)
    assert Counter(play["source"] for play in sample) == {
        "train": round(source_counts["train"] / 4),
        "test": source_counts["test"],
    }
    for key_fn in (
        lambda p: p["username"],
        lambda p: p["reason_end"],
        lambda p: str(p["ts"])[:7],
    ):
        sample_counts = Counter(
            key_fn(play) for play in sample if play["source"] == "train"
        )
        total_counts = Counter(
            key_fn(play) for play in all_plays if play["source"] == "train"
        )
        assert all(
            abs(sample_counts[value] - n / 4) <= 3 * math.sqrt(n)
            for value, n in total_counts.items()
        )


def test_catalog_sample_covers_all_file_kinds(spark, sample_dir):
    sample = collect_records(loading.sample_catalog_files(spark, sample_dir))
    kind_counts = {
        size: Counter(row["kind"] for row in sample if row["max_files"] == size)
        for size in loading.CATALOG_SAMPLE_SIZES
    }
    assert len({(row["max_files"], row["file_name"]) for row in sample}) == len(sample)
    assert kind_counts[0] == kind_counts[20500] and set(kind_counts[0]) == {
        "track",
        "episode",
        "other",
    }
    assert kind_counts[100].total() == 100
    assert all(
        abs(kind_counts[100][k] - 100 * n / kind_counts[0].total()) <= 30
        for k, n in kind_counts[0].items()
    )
