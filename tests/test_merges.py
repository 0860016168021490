"""Tests for change detection after merges."""

import pytest

from earshot.incremental import merges
from earshot.session import create_local_df
from earshot.storage.tables import KeyedTable
from tests.helpers import collect_by_key, get_physical_plan

SCHEMA = "key string, value int, note string"


def make_merged_table(
    spark, table_dir, existing_rows: list[tuple], incoming_rows: list[tuple]
) -> KeyedTable:
    table = KeyedTable(spark, str(table_dir), SCHEMA, ["key"])
    table.replace(
        create_local_df(spark, [(*row, "old") for row in existing_rows], SCHEMA)
    )
    table.merge(
        create_local_df(spark, [(*row, "new") for row in incoming_rows], SCHEMA)
    )
    return table


def test_change_detection_after_large_merge_shuffles_each_snapshot_once(
    strained, tmp_path
):
    existing_rows = [("a", 1), ("b", 2), ("c", None), ("d", 4)]
    table = make_merged_table(
        strained,
        tmp_path,
        existing_rows,
        [("b", None), ("c", None), ("d", 4), ("e", 5)],
    )
    result_df = merges.read_all_rows_with_change_type(table, 0, ["key", "value"])
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 2
    assert collect_by_key(result_df, "key", "value", "note", "change") == {
        "a": (1, "old", "kept"),
        "b": (None, "new", "updated"),
        "c": (None, "new", "kept"),
        "d": (4, "new", "kept"),
        "e": (5, "new", "inserted"),
    }


@pytest.mark.parametrize("odd", [("a", 3), (None, 1)])
def test_null_and_duplicate_key_handling_is_independent_of_merge_size(
    spark, tmp_path, monkeypatch, odd
):
    table = make_merged_table(
        spark, tmp_path, [("a", 1), ("a", 2), (None, 1)], [("a", 1), odd]
    )
    results = []
    for threshold in (0, 1):
        monkeypatch.setattr(merges, "MANY_MERGED", threshold)
        results.append(
            sorted(
                merges.read_all_rows_with_change_type(table, 0, ["value"]).collect(),
                key=str,
            )
        )
    assert results[0] == results[1]
