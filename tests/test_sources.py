"""Tests for reading directories of raw files and for loader and writer output."""

import gzip
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from earshot.jobs.recovery import QuarantinedLog
from earshot.plans import loading, loading_sql, models, skips, skips_sql
from earshot.reports.skip_rates import ASSOCIATED_COLUMNS, ASSOCIATED_PAIRS
from earshot.schemas import LOG_LINE_SCHEMA, PLAY_SCHEMA, PLAY_COLUMNS
from earshot.sources import catalogs, play_logs
from earshot.sources.stored import conform_to_schema
from earshot.storage.tables import AppendTable
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    at,
    collect_by_key,
    configured,
    read_prediction_rows,
    fail_after,
    frame,
    collect_records,
    run_sql,
)


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return awkward_data.write_raw_files(
        tmp_path_factory.mktemp("raw"), awkward_data.make_tables()
    )


def test_line_numbers_are_correct_when_files_span_partitions(either_way, raw_dir):
    with configured(either_way, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = collect_records(play_logs.read_log_lines(either_way, raw_dir / "logs"))
    assert sorted(lines, key=repr) == sorted(
        awkward_data.make_tables()["log_lines"], key=repr
    )


def test_load_logs_matches_reference_sql_and_overwrites_previous_output(
    spark, raw_dir, awkward_dir, sample_dir, tmp_path
):
    loading.load_play_logs(spark, sample_dir, str(tmp_path))
    loaded = play_logs.load_logs(spark, str(raw_dir / "logs"), str(tmp_path))
    assert_same_rows(loaded.plays, run_sql(awkward_dir, loading_sql.LOAD_PLAY_LOGS))
    assert_same_rows(
        loaded.rejected, run_sql(awkward_dir, loading_sql.REJECTED_LOG_LINES)
    )


def test_reads_gzipped_logs_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "train_data.txt.gz").write_bytes(
        gzip.compress("\ufeffa\r\n\r\nb".encode())
    )
    lines_df = play_logs.read_log_lines(spark, tmp_path)
    assert collect_by_key(lines_df, "line_no", "line") == {1: "a", 2: "", 3: "b"}


def test_duplicate_log_file_names_are_rejected_to_avoid_header_mismatch(
    spark, tmp_path
):
    for day, header in {"monday": "obs_id\tts", "tuesday": "ts\tobs_id"}.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "train_data.txt").write_text(header)
    with pytest.raises(ValueError, match="train_data.txt"):
        play_logs.read_log_lines(spark, tmp_path / "*")


def test_custom_log_format_handles_renames_null_tokens_and_missing_flags(spark):
    header = [{"track_uri": "their_uri"}.get(name, name) for name in PLAY_COLUMNS]
    values = {
        "obs_id": "1",
        "their_uri": "track:1",
        "username": "None",
        "offline": "false",
    }
    lines = ["\t".join(header), "\t".join(values.get(name, "-") for name in header)]
    rows = [
        {"file_name": "f", "line_no": n, "line": line}
        for n, line in enumerate(lines, start=7)
    ]
    log_format = play_logs.LogFormat(
        null_tokens=("-",), renames={"their_uri": "track_uri"}
    )
    plays_df = play_logs.validate_lines(
        frame(spark, rows, LOG_LINE_SCHEMA), log_format
    ).plays
    assert collect_by_key(plays_df, "obs_id", "track_uri", "username", "ts") == {
        1: ("track:1", "None", None)
    }
    assert collect_by_key(plays_df, "obs_id", "shuffle", "offline") == {
        1: (None, False)
    }
    default_flag_format = replace(log_format, missing_flag=True)
    filled_df = play_logs.parse_plays_leniently(
        frame(spark, rows, LOG_LINE_SCHEMA), default_flag_format
    )
    assert collect_by_key(filled_df, "obs_id", "shuffle", "offline") == {
        1: (True, False)
    }


def test_quarantine_replay_recovers_alternate_timestamp_formats(
    strained, tmp_path, monkeypatch
):
    timestamp_cases = {
        "2024-01-06T01:00": at(3600),
        "2024-01-06 01:00Z": at(3600),
        "2024-01-06 01:00+01:00": at(0),
        "2024-01-06T01:00-0130": at(9000),
        "2024-01-06 01:00:01.5000001234+0100": at(1.5),
        "06/01/2024 00:01": at(60),
        "30/02/2024 00:01": None,
        "6/1/2024 00:01": None,
        "2024-01-06T01:00.5": None,
    }
    valid_line = "\t".join({"obs_id": "99"}.get(name, "") for name in PLAY_COLUMNS)
    two_column_log = [
        "ts\tobs_id",
        *[f"{text}\t{n}" for n, text in enumerate(timestamp_cases)],
        "\t0",
        "\t99",
    ]
    files = {
        "a": two_column_log,
        "b": ["\t".join(PLAY_COLUMNS), valid_line],
        "c": ["obs_id", "1"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    data_dir = awkward_data.write_tables(tmp_path, {"log_lines": lines})
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power"):
        fail_after(patch, AppendTable, "append")
        loading.replay_quarantine_job(strained, data_dir, output_dir)
    expected = [(None if ts else "bad_ts", ts) for ts in timestamp_cases.values()]
    expected += [
        ("duplicate_id", None),
        ("duplicate_id", None),
        ("missing_column", None),
    ]
    for _ in range(2):
        replayed_df = loading.replay_quarantine_job(strained, data_dir, output_dir)
        rows = collect_records(replayed_df.orderBy("file_name", "line_no"))
        assert [(row["new_reason"], row["ts"]) for row in rows] == expected
        log = QuarantinedLog(strained, output_dir)
        assert (log.plays.read().count(), log.quarantine.read().count()) == (7, 6)


def test_pivoted_association_tables_match_long_format(spark, awkward_dir, tmp_path):
    skips.export_association_grids(spark, awkward_dir, str(tmp_path))
    cells = {
        (a, b, row[a], pivot_value, n)
        for a, b in ASSOCIATED_PAIRS
        for row in pq.read_table(tmp_path / f"{a}_by_{b}").to_pylist()
        for pivot_value, n in list(row.items())[1:]
    }
    long_rows = run_sql(awkward_dir, skips_sql.CONTINGENCY_TABLES).to_pylist()
    assert cells == {tuple(row.values()) for row in long_rows}
    matrix = pq.read_table(tmp_path / "cramers_v").to_pydict()
    assert tuple(matrix.pop("column_name")) == tuple(matrix) == ASSOCIATED_COLUMNS
    for a, b, v in map(
        dict.values, run_sql(awkward_dir, skips_sql.CRAMERS_V_MATRIX).to_pylist()
    ):
        assert matrix[b][ASSOCIATED_COLUMNS.index(a)] == pytest.approx(v)


def test_reads_all_catalog_files_including_empty_ones(spark, raw_dir):
    files_df = catalogs.read_catalog_files(spark, raw_dir / "catalog")
    expected = awkward_data.make_tables()["catalog_files"]
    assert collect_by_key(files_df, "file_name", "body") == {
        f["file_name"]: f["body"] for f in expected
    }


def test_reads_gzipped_documents_and_treats_corrupt_ones_as_empty(spark, tmp_path):
    # The corrupt files are synthetic test data.
    compressed = gzip.compress(b"{\n}")
    contents = {
        "plain": b"{}",
        "whole.gz": compressed,
        "cut.gz": compressed[:12],
        "empty.gz": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual = sorted(map(tuple, catalogs.read_catalog_files(spark, tmp_path).collect()))
    assert actual == [
        ("cut.gz", ""),
        ("empty.gz", ""),
        ("plain", "{}"),
        ("whole.gz", "{\n}"),
    ]


def test_unparseable_documents_are_quarantined(spark, raw_dir, awkward_dir, tmp_path):
    tracks_df = catalogs.load_catalog(
        spark, raw_dir / "catalog", catalogs.TRACKS, str(tmp_path)
    )
    assert_same_rows(tracks_df, run_sql(awkward_dir, loading_sql.LOAD_TRACK_CATALOG))
    quarantined = pq.read_table(tmp_path / "unreadable_tracks")["body"].to_pylist()
    assert sorted(quarantined) == sorted(awkward_data.UNPARSEABLE_BODIES)


def test_catalog_is_empty_when_no_files_match(spark, raw_dir, tmp_path):
    kind = replace(catalogs.EPISODES, file_prefix="nothing")
    episodes_df = catalogs.load_catalog(spark, raw_dir / "catalog", kind, str(tmp_path))
    assert episodes_df.isEmpty() and "show_media_type" in episodes_df.columns


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    (tmp_path / "api_track_1").write_text(
        '{"popularity": "high", "album": 3, "name": "Hit"}'
    )
    files_df = catalogs.read_catalog_files(spark, tmp_path)
    parsed_df = catalogs.parse_documents(files_df, catalogs.TRACKS)
    assert collect_by_key(parsed_df, "name", "popularity", "album") == {
        "Hit": (None, None)
    }


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="the log lacks .*: ts, shuffle"):
        conform_to_schema(
            frame(spark, []).drop("shuffle", "ts"), PLAY_SCHEMA, "the log"
        )


def test_history_part_files_are_sorted_by_position(spark, awkward_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history_df = loading.sorted_listening_history(spark, awkward_dir, str(tmp_path))
    part_files = sorted((tmp_path / "listening_history").glob("part-*"))
    written_ids = [
        obs_id
        for path in part_files
        for obs_id in pq.read_table(path)["obs_id"].to_pylist()
    ]
    assert len(part_files) > 1
    assert collect_by_key(history_df, "position", "obs_id") == dict(
        enumerate(written_ids, start=1)
    )


def test_predictions_are_sorted_by_id_and_overwrite_previous_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    models.baseline_predictions(spark, sample_dir, str(tmp_path))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        predictions_df = models.baseline_predictions(spark, awkward_dir, str(tmp_path))
    expected = sorted(collect_by_key(predictions_df, "obs_id", "pred_proba").items())
    assert read_prediction_rows(tmp_path / "predictions") == expected
