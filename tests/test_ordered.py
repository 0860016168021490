"""Running aggregates must stay exact and balanced across tasks, regardless of key skew."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from earshot.operators import ordered
from earshot.operators.ordered import (
    OrderedGroups,
    PriorOccurrences,
    count_preceding,
    group_sum,
    max_preceding,
    next_non_null_monotonic,
    scan_ordered_groups,
    sum_preceding,
    with_row_number,
)
from earshot.session import create_local_df
from tests.helpers import collect_by_key, largest_task_share, get_physical_plan

SCHEMA = "id bigint, key string, time bigint, value bigint"


def make_skewed_rows(hot_key: str | None) -> list[tuple]:
    """Generate rows where about half have `hot_key` and about half share the same time."""
    rng = random.Random(1)
    return [
        (
            row_id,
            rng.choice([hot_key, f"key {rng.randrange(150)}"]),
            rng.choice([None, 5, 5, 5, rng.randrange(-99, 99), rng.randrange(99)]),
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in rng.sample(range(5000), 1500)
    ]


@pytest.mark.parametrize(
    ("hot_key", "keys"), [("hot", ["key"]), (None, ["key"]), ("hot", [])]
)
def test_aggregates_match_python_reference(either_way, hot_key, keys):
    rows = make_skewed_rows(hot_key)
    groups = {}
    for row in sorted(rows, key=lambda row: (row[2] is not None, row[2] or 0, row[0])):
        groups.setdefault(row[1] if keys else "all", []).append(row)
    expected = {}
    for group_rows in groups.values():
        for index, row in enumerate(group_rows):
            preceding = [
                other[3] for other in group_rows[:index] if other[3] is not None
            ]
            following = [
                other[3] for other in group_rows[index + 1 :] if other[3] is not None
            ]
            total = sum(preceding) + (row[3] or 0) + sum(following)
            preceding_max = max(preceding, default=None)
            non_null_indices = (
                i
                for i in range(index + 1, len(group_rows))
                if group_rows[i][3] is not None
            )
            second_step_values = sum(range(index)), next(non_null_indices, None)
            expected[row[0]] = (
                index,
                sum(preceding),
                preceding_max,
                total,
                *second_step_values,
            )

    first_step = {
        "index": count_preceding(),
        "sum": sum_preceding("value"),
        "max": max_preceding("value"),
        "total": group_sum("value"),
    }
    second_step = {
        "sum_of_indexes": sum_preceding("index"),
        "next_filled": next_non_null_monotonic("IF(value IS NULL, NULL, index)"),
    }
    df = create_local_df(either_way, rows, SCHEMA)
    result_df = scan_ordered_groups(df, keys, ["time", "id"], first_step, second_step)
    assert result_df.columns == [*df.columns, *first_step, *second_step]
    assert collect_by_key(result_df, "id", *first_step, *second_step) == expected


@pytest.mark.parametrize(
    ("hot_key", "keys"), [("hot", ["key"]), (None, ["key"]), ("hot", [])]
)
def test_prior_occurrences_match_python_reference(either_way, hot_key, keys):
    rows = make_skewed_rows(hot_key)
    counts_by_time = Counter()
    id_sums_by_value = Counter()
    expected = {}
    for row_id, key, time, value in sorted(rows):
        group = key if keys else "all"
        expected[row_id] = counts_by_time[group, time], id_sums_by_value[group, value]
        counts_by_time[group, time] += 1
        id_sums_by_value[group, value] += row_id

    df = create_local_df(either_way, rows, SCHEMA)
    result_df = scan_ordered_groups(
        df,
        keys,
        ["id"],
        times=PriorOccurrences("time"),
        ids=PriorOccurrences("value", "id"),
    )
    assert result_df.columns == [*df.columns, "times", "ids"]
    assert collect_by_key(result_df, "id", "times", "ids") == expected


def test_lookahead_when_window_partitions_exceed_buffer(spark):
    df = spark.range(100_000).selectExpr("id", "IF(id % 30000 = 0, id, NULL) AS mark")
    result_df = scan_ordered_groups(
        df, [], ["id"], {"next_mark": next_non_null_monotonic("mark")}
    )
    expected_expr = "IF(id < 90000, (id DIV 30000 + 1) * 30000, NULL)"
    assert result_df.filter(f"next_mark <=> {expected_expr}").count() == 100_000


@pytest.mark.parametrize(
    ("hot_key", "keys"), [("hot", ["key"]), (None, ["key"]), ("hot", [])]
)
def test_skewed_group_is_distributed_across_tasks(strained, hot_key, keys):
    df = create_local_df(strained, make_skewed_rows(hot_key), SCHEMA)
    assert (
        largest_task_share(with_row_number(df, "rank", keys, ["time", "id"]), "rank")
        < 0.25
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_points_from_distributed_sample_sort_give_correct_balanced_result(
    strained, monkeypatch, keys
):
    df = create_local_df(strained, make_skewed_rows("hot"), SCHEMA)
    expected = collect_by_key(
        with_row_number(df, "rank", keys, ["time", "id"]), "id", "rank"
    )
    monkeypatch.setattr(ordered, "STRETCH_ROWS", 160)
    ranked_df = with_row_number(df, "rank", keys, ["time", "id"])
    assert collect_by_key(ranked_df, "id", "rank") == expected
    assert largest_task_share(ranked_df, "rank") < 0.25


def test_only_large_groups_are_split(strained):
    df = create_local_df(strained, make_skewed_rows("hot"), SCHEMA)
    groups = OrderedGroups.of(df, ["key"], ["time", "id"])
    assert set(collect_by_key(df.filter(groups.is_cut()), "id", "key").values()) == {
        "hot"
    }


def test_result_is_independent_of_split_points(strained):
    df = create_local_df(strained, make_skewed_rows("hot"), SCHEMA)
    groups = OrderedGroups.of(df, ["key"], ["time", "id"])
    result_dfs = [
        replace(groups, cuts=split_points).scan(
            {"n": count_preceding()}, alike=PriorOccurrences("value")
        )
        for split_points in ((), groups.cuts[:1], groups.cuts[::-1] * 2)
    ]
    results = [
        collect_by_key(result_df, "id", "n", "alike") for result_df in result_dfs
    ]
    assert results[0] == results[1] == results[2]


def test_small_groups_use_one_shuffle_and_no_join(spark):
    df = create_local_df(spark, make_skewed_rows("hot"), SCHEMA)
    steps = {"n": count_preceding()}, {"m": sum_preceding("n * 2")}
    plan = get_physical_plan(scan_ordered_groups(df, ["key"], ["id"], *steps))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
