"""Tests for versioned tables, progress markers and the shared staging directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from earshot.session import create_local_df
from earshot.storage import files, tables
from earshot.storage.progress import Progress, compute_input_signature
from earshot.storage.tables import NO_VERSION, REMOVED, AppendTable, KeyedTable
from earshot.storage.workspace import (
    CHECKPOINT_SETTING,
    get_shared_dir,
    stage,
    staging_scope,
)
from tests.helpers import collect_by_key, get_physical_plan

SCHEMA = "key string, value int"


def changes(spark, values_by_key: dict):
    """Build a DataFrame of changes to merge, where a None value marks its key for deletion."""
    rows = [(key, value, value is None) for key, value in values_by_key.items()]
    return create_local_df(spark, rows, f"{SCHEMA}, {REMOVED} boolean")


def content(rows) -> dict:
    return collect_by_key(rows, "key", "value")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"])


def test_unwritten_table_is_empty(table):
    assert table.version() == NO_VERSION and content(table.read()) == {}


def test_merge_inserts_updates_and_deletes(spark, table):
    table.replace(changes(spark, {"a": 1, "b": 2, None: 3, "d": 4}))
    table.merge(changes(spark, {"a": 10, None: 30, "b": None, "e": 5}))
    table.merge(changes(spark, {"a": 100, "b": 200, "e": None}))
    assert content(table.read()) == {"a": 100, "b": 200, None: 30, "d": 4}
    assert content(table.read(1)) == {"a": 10, None: 30, "d": 4, "e": 5}
    keys_df = changes(spark, {None: 0, "b": 0, "e": 0})
    assert content(table.read_keys(keys_df)) == {None: 30, "b": 200}
    assert content(table.unchanged_since(1)) == {None: 30, "d": 4}
    before_df, after_df = table.changes_since(1)
    assert (content(before_df), content(after_df)) == (
        {"a": 10, "e": 5},
        {"a": 100, "b": 200},
    )


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table):
    table.replace(changes(spark, {"a": 1}))
    table.merge(changes(spark, {"a": 2, "half": 0}))
    Path(table.path, "changes/version=1/_SUCCESS").unlink()
    assert table.version() == 0 and content(table.read()) == {"a": 1}
    table.merge(changes(spark, {"a": 3}))
    assert content(table.read()) == {"a": 3}


def test_compaction_preserves_data_versions_and_change_history(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    for updates in ({"a": 1, "b": 1}, {"a": None}, {"c": 3}):
        table.merge(changes(spark, updates))
    assert Path(table.path, "snapshots/version=1/_SUCCESS").exists()
    assert table.version() == 2 and content(table.read()) == {"b": 1, "c": 3}
    assert list(map(content, table.changes_since(0))) == [{"a": 1}, {"c": 3}]
    assert not table.replaced_since(0)
    table.replace(changes(spark, {"z": 9}))
    assert table.replaced_since(2) and content(table.read()) == {"z": 9}


def test_superseded_directories_can_be_deleted_safely(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    for target_table, write in (
        (table, table.merge),
        (append_table, append_table.append),
    ):
        target_table.replace(changes(spark, {"a": 1}))
        write(changes(spark, {"b": 2}))
        target_table.compact()
        write(changes(spark, {"c": 3}))
        assert (
            target_table.superseded(oldest_needed=0) == []
            and len(target_table.superseded()) == 2
        )
        for version_dir in target_table.superseded():
            shutil.rmtree(version_dir)
        assert target_table.version() == 2 and content(target_table.read()) == {
            "a": 1,
            "b": 2,
            "c": 3,
        }


def test_merge_filesystem_calls_do_not_grow_with_version_history(
    spark, table, monkeypatch
):
    def count_filesystem_calls(num_versions: int) -> int:
        for version in range(num_versions):
            for kind in tables.SNAPSHOTS, tables.CHANGES:
                version_dir = Path(table.path, kind, f"version={version}")
                version_dir.mkdir(parents=True, exist_ok=True)
                (version_dir / "_SUCCESS").touch()
        table.replace(changes(spark, {"a": 1}))
        path_spy.reset_mock()
        table.merge(changes(spark, {"b": 2}))
        assert (
            content(table.read()) == {"a": 1, "b": 2}
            and table.version() == num_versions + 1
        )
        assert not any("*/" in call.args[1] for call in path_spy.call_args_list)
        return path_spy.call_count

    monkeypatch.setattr(files, "hadoop_path", path_spy := Mock(wraps=files.hadoop_path))
    assert count_filesystem_calls(3) == count_filesystem_calls(500)


def test_append_is_idempotent_per_version(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    append_table.append(changes(spark, {}), version=0)
    for _ in range(2):
        append_table.append(changes(spark, {"a": 1, "b": None}), version=1)
    assert content(append_table.read()) == {"a": 1, "b": None}


def test_completed_step_reruns_only_on_changed_inputs_or_truncated_marker(
    spark, tmp_path
):
    progress = Progress(spark, str(tmp_path), "inputs")
    action = Mock(return_value={"auc": 0.5})
    assert (
        progress.once("step", action) == progress.once("step", action) == {"auc": 0.5}
    )
    assert action.call_count == 1
    (tmp_path / ".step.json.crc").unlink()
    (tmp_path / "step.json").write_text('{"signature": "inp')
    progress.once("step", action)
    assert action.call_count == 2
    with pytest.raises(OSError):
        progress.depending_on("other").once("step", Mock(side_effect=OSError))
    progress.once("step", action)
    assert action.call_count == 3


def test_input_signature_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "log.txt").write_text("a")
    initial_signature = compute_input_signature(spark, str(tmp_path))
    assert compute_input_signature(spark, str(tmp_path)) == initial_signature
    (tmp_path / "log.txt").write_text("ab")
    assert compute_input_signature(spark, str(tmp_path)) != initial_signature


def test_staging_uses_shared_dir_and_scope_cleans_up_only_its_own_files(spark):
    def create_staged_file() -> Path:
        return Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)

    outer_file = create_staged_file()
    with staging_scope():
        inner_file = create_staged_file()
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert outer_file.exists() and not inner_file.exists()


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("replaced", [2, 50])
def test_multi_pass_read_of_merged_table_avoids_shuffle(strained, tmp_path, replaced):
    initial = {None: -1, "gone": -2} | {f"key {n}": n for n in range(60)}
    updates = {None: 7, "gone": None, "new": 8} | {
        f"key {n}": 100 + n for n in range(replaced)
    }
    table = KeyedTable(strained, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_local_df(strained, initial.items(), SCHEMA))
    assert collect_by_key(table.read_for_many_passes(), "key", "value") == initial
    table.merge(changes(strained, updates))
    merged_df = table.read_for_many_passes()
    assert "Exchange hashpartitioning" not in get_physical_plan(merged_df)
    assert collect_by_key(merged_df, "key", "value") == {
        key: value for key, value in (initial | updates).items() if value is not None
    }
