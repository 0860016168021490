import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.sharding import assign_shards, feistel_permute, write_shards
from tests.helpers import (
    STRESS_CONFIG,
    collect_by_key,
    configured,
    largest_task_share,
    get_physical_plan,
)
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    sort_rows,
    make_prose,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sort_rows(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


def collect_positions(spark, total: int, seed: int) -> list[int]:
    positions_df = spark.range(total).select(feistel_permute(F.col("id"), total, seed))
    return [position for (position,) in positions_df.collect()]


@pytest.mark.parametrize("total", [1, 2, 5, 64, 65, 1000])
def test_feistel_permute_is_bijective_for_any_row_count(spark, total):
    assert sorted(collect_positions(spark, total, seed=total)) == list(range(total))


def test_positions_are_uncorrelated_and_depend_on_seed(spark):
    first, second = (collect_positions(spark, 5000, seed) for seed in (1, 2))
    correlations = np.corrcoef(
        [range(5000), first, np.roll(first, 1), second]
    ) - np.eye(4)
    assert abs(correlations).max() < 0.05


def test_feistel_permute_supports_a_trillion_rows(spark):
    total = 10**12 + 7
    tail_df = spark.range(total - 500, total).select(
        feistel_permute(F.col("id"), total, 0).alias("position")
    )
    assert (
        tail_df.where(F.col("position").between(0, total - 1)).distinct().count() == 500
    )


def test_shard_assignment_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [(i, make_prose(i, 5)) for i in range(200)] + [(7, "repeated")] * 150
    rows += [
        (None, None, None),
        (None, "", "a"),
        (None, "a", None),
        (3, make_prose(1, 200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "map(1, 2) AS shard"
    )
    sharded_df = assign_shards(docs, 24)
    assert collect_sorted_tuples(
        sharded_df, "shard", "slot"
    ) == expected_shard_positions(len(rows), 24)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == sort_rows(
        row[:2] for row in rows
    )
    assert has_conflicting_columns_intact(sharded_df)
    expected = collect_sorted_tuples(sharded_df)
    with configured(spark, STRESS_CONFIG | {"spark.sql.shuffle.partitions": "1"}):
        assert collect_sorted_tuples(assign_shards(docs.repartition(5), 24)) == expected
    assert assign_shards(docs.limit(0), 24).isEmpty()


def test_heavily_duplicated_row_does_not_cause_task_skew(strained):
    docs = documents(strained, [(i if i % 2 else 0, "same") for i in range(4000)])
    sharded_df = assign_shards(docs, 7)
    assert collect_sorted_tuples(
        sharded_df, "shard", "slot"
    ) == expected_shard_positions(4000, 7)
    assert largest_task_share(sharded_df.where("doc_id = 0"), "slot") < 0.3


@pytest.mark.parametrize("total", [0, 2, 90, 91])
def test_shard_files_are_sorted_by_slot(spark, tmp_path, total):
    sharded_df = assign_shards(documents(spark, [(i, str(i)) for i in range(total)]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
        assert sum(slots, []) == [position // 3 for position in range(shard, total, 3)]
        assert all(len(file_slots) <= 12 for file_slots in slots)


def test_shard_layout_of_stored_documents(spark, sample_dir):
    layout_df = queries.compute_shard_layout(spark, sample_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert collect_by_key(layout_df, "doc_id", "size", "text_crc32") == expected
    assert collect_sorted_tuples(
        layout_df, "shard", "slot"
    ) == expected_shard_positions(len(texts), 24)
    plan = get_physical_plan(layout_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
