"""Tests for lookup joins and salting."""

import random

import pytest

from earshot.operators.balance import repartition_with_salting
from earshot.operators.lookup import (
    Lookup,
    attach,
    attach_related,
    skew_safe_semi_join,
    exclude_existing_keys,
)
from earshot.session import create_local_df
from tests.helpers import (
    collect_by_key,
    configured,
    largest_task_share,
    get_physical_plan,
)

LOOKUP_VALUES = {f"key {i}": i for i in range(200)}


def make_facts_and_lookup(spark, hot_key):
    rng = random.Random(2)
    keys = [rng.choice([hot_key, f"key {rng.randrange(300)}"]) for _ in range(2000)]
    lookup_df = create_local_df(
        spark, [*LOOKUP_VALUES.items(), (None, -1)], "key string, value int"
    )
    return (
        keys,
        create_local_df(spark, enumerate(keys), "id int, key string"),
        Lookup.of(lookup_df, "key"),
    )


@pytest.mark.parametrize("hot_key", ["key 7", "unknown", None])
def test_join_preserves_fact_rows_and_never_matches_null_keys(either_way, hot_key):
    keys, facts_df, lookup = make_facts_and_lookup(either_way, hot_key)
    joined_df = attach(facts_df, lookup, spread_by=["id"])
    assert collect_by_key(joined_df, "id", "value") == dict(
        enumerate(map(LOOKUP_VALUES.get, keys))
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(spark):
    _, facts_df, lookup = make_facts_and_lookup(spark, "key 7")
    plan = get_physical_plan(attach(facts_df, lookup, spread_by=["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("hot_key", ["key 7", None])
def test_large_lookup_join_salts_hot_key(strained, hot_key):
    _, facts_df, lookup = make_facts_and_lookup(strained, hot_key)
    joined_df = attach(facts_df, lookup, spread_by=["id"])
    assert not lookup.fits_broadcast() and "SortMergeJoin" in get_physical_plan(
        joined_df
    )
    with configured(strained, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_task_share(joined_df, "value") < 0.3


def test_large_lookups_with_same_join_key_shuffle_facts_once(strained):
    _, facts_df, lookup = make_facts_and_lookup(strained, "key 7")
    other_lookup = Lookup.of(lookup.rows.withColumnRenamed("value", "other"), "key")
    plan = get_physical_plan(attach(facts_df, lookup, other_lookup, spread_by=["id"]))
    assert plan.count("Exchange hashpartitioning") == 3


def test_related_lookups_with_different_join_keys_shuffle_facts_once(strained):
    keys, facts_df, lookup = make_facts_and_lookup(strained, None)
    facts_df = facts_df.selectExpr(
        "*", "IF(id % 3 = 0, NULL, concat('key ', id % 7)) AS other_key"
    )
    other_lookup = Lookup.of(lookup.rows.toDF("other_key", "other"), "other_key")
    joined_df = attach_related(facts_df, lookup, other_lookup, spread_by=["id"])
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2
    assert collect_by_key(joined_df, "id", "value", "other") == {
        i: (LOOKUP_VALUES.get(key), i % 7 if i % 3 else None)
        for i, key in enumerate(keys)
    }


@pytest.mark.parametrize("wrapped", ["{}", "struct({})", "array({})"])
def test_size_estimate_uses_uncompressed_string_size(spark, wrapped):
    df = spark.range(100).selectExpr(
        "id", wrapped.format("repeat('x', 10000)") + " AS text"
    )
    assert Lookup.of(df, "id").size > 1_000_000


def test_exclude_existing_keys_broadcasts_small_incoming_side(spark):
    new_keys_df = exclude_existing_keys(
        spark.range(-2, 3), spark.range(10_000_000), "id"
    )
    assert sorted(row.id for row in new_keys_df.collect()) == [-2, -1]
    assert "LeftSemi, BuildRight" in get_physical_plan(new_keys_df)


def test_semi_join_ignores_duplicate_and_null_keys(either_way):
    keys, facts_df, _ = make_facts_and_lookup(either_way, None)
    keys_df = create_local_df(
        either_way,
        [[key] for key in [*LOOKUP_VALUES, *LOOKUP_VALUES, None]],
        "key string",
    )
    matched_df = skew_safe_semi_join(facts_df, keys_df, spread_by=["id"])
    assert collect_by_key(matched_df, "id", "key") == {
        i: key for i, key in enumerate(keys) if key in LOOKUP_VALUES
    }


def test_salted_repartition_splits_only_hot_key(strained):
    _, facts_df, _ = make_facts_and_lookup(strained, "hot")
    partitioned_df = repartition_with_salting(facts_df, ["key"], ["id"]).selectExpr(
        "key", "spark_partition_id()"
    )
    partitions_per_key = collect_by_key(
        partitioned_df.distinct().groupBy("key").count(), "key", "count"
    )
    assert partitions_per_key.pop("hot") > 4 and set(partitions_per_key.values()) == {1}
