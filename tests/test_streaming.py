"""Tests that streaming output is independent of micro-batch boundaries and failure points."""

import os
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from earshot.model.classifier import Settings
from earshot.operators.lookup import BROADCAST_BYTES_SETTING
from earshot.plans import streams, streams_sql
from earshot.schemas import FEED_PLAY_SCHEMA, TRACK, USER
from earshot.sources.stored import read_feed
from earshot.storage.tables import AppendTable, KeyedTable
from earshot.streaming import aggregates, histories, landing
from earshot.streaming.backfill import backfill, split_by_range
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    at,
    collect_by_key,
    configured,
    fail_after,
    count_scanned_files,
    frame,
    get_physical_plan,
    run_sql,
    find_reference_sql,
)


@pytest.mark.parametrize(
    ("query", "table", "write"),
    [
        (streams.stream_ingest_plays, AppendTable, "append"),
        (streams.stream_log_files, AppendTable, "append"),
        (streams.stream_user_profiles, KeyedTable, "merge"),
        (streams.stream_sessions, KeyedTable, "merge"),
        (streams.stream_repetition_counts, KeyedTable, "merge"),
    ],
)
def test_output_is_exactly_once_after_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path, monkeypatch, query, table, write
):
    original_write = getattr(table, write)

    def write_then_fail(self, df, version):
        original_write(self, df, version)
        if version == 1:
            raise OSError("the power went off")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patch.setattr(table, write, write_then_fail)
        query(spark, awkward_dir, str(tmp_path))
    resumed_df = query(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed_df, run_sql(awkward_dir, find_reference_sql(query)))


@pytest.mark.parametrize("is_stopped", [True, False], ids=["stopped", "finished"])
@pytest.mark.parametrize(
    ("query", "table", "is_early"),
    [
        (streams.stream_user_profiles, "play_feed", lambda row: row["obs_id"] % 3 == 0),
        (
            streams.stream_repetition_counts,
            "train_plays",
            lambda row: row["obs_id"] < 250_000,
        ),
        (
            streams.stream_catalog_lookup,
            "catalog_files",
            lambda row: "1" in row["file_name"],
        ),
    ],
    ids=["by time of sending", "by id", "by whole files"],
)
def test_rerun_after_source_table_grows_matches_fresh_run(
    spark, awkward_dir, tmp_path, monkeypatch, query, table, is_early, is_stopped
):
    early_tables = {table: list(filter(is_early, awkward_data.make_tables()[table]))}
    early_dir = awkward_data.write_tables(tmp_path / "early", early_tables)
    output_dir = str(tmp_path / "out")
    if is_stopped:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power"):
            fail_after(patch, StreamingQuery, "awaitTermination")
            query(spark, early_dir, output_dir)
    else:
        query(spark, early_dir, output_dir)
    assert_same_rows(
        query(spark, awkward_dir, output_dir),
        run_sql(awkward_dir, find_reference_sql(query)),
    )


def test_session_batch_prunes_unaffected_month_partitions(spark, tmp_path, monkeypatch):
    def make_plays_df(*days: float):
        return frame(spark, [{USER: "ana", "ts": at(day * 86_400)} for day in days])

    table = histories.open_sessions_table(spark, str(tmp_path))
    backfill([make_plays_df(0, 40, 80, 120)], histories.track_sessions, str(tmp_path))
    table.compact()
    original_read = KeyedTable.read
    scanned_file_counts = []

    def spy_read(self, *args, **kwargs):
        scanned_file_counts.append(
            count_scanned_files(df := original_read(self, *args, **kwargs))
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    backfill([make_plays_df(120.01)], histories.track_sessions, str(tmp_path))
    assert sorted(collect_by_key(table.read(), "started_at", "plays").values()) == [
        1,
        1,
        1,
        2,
    ]
    assert scanned_file_counts == [1, 4]


def test_out_of_order_and_redelivered_batches_do_not_change_result(
    spark, awkward_dir, tmp_path
):
    feed_df = read_feed(spark, awkward_dir)
    batches = [
        *reversed(split_by_range(feed_df, "sent_at", 2)),
        feed_df.limit(0),
        feed_df,
    ]
    backfill(batches, aggregates.track_hourly_skip_rates, str(tmp_path))
    table = aggregates.hourly_skip_rates(spark, str(tmp_path))
    assert table.version() == 3
    assert_same_rows(
        table.read(), run_sql(awkward_dir, streams_sql.STREAM_HOURLY_SKIP_RATES)
    )


def test_late_plays_merge_sessions_and_update_start_time(spark, tmp_path):
    batches = [
        frame(spark, [{USER: "ana", "ts": at(seconds)} for seconds in times])
        for times in ([1000, 4600, 9000], [2800], [0, 9000, 10800.000001])
    ]
    backfill(batches, histories.track_sessions, str(tmp_path))
    table = histories.open_sessions_table(spark, str(tmp_path))
    assert table.read(0).count() == 3
    assert collect_by_key(table.read(), "started_at", "ended_at", "plays") == {
        at(0): (at(4600), 4),
        at(9000): (at(9000), 2),
        at(10800.000001): (at(10800.000001), 1),
    }


def test_raw_files_are_ingested_exactly_once_as_they_arrive(
    spark, awkward_dir, tmp_path
):
    logs_dir = (
        awkward_data.write_raw_files(tmp_path, awkward_data.make_tables()) / "logs"
    )
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    for pattern in ("train*", "test*"):
        for path in logs_dir.glob(pattern):
            shutil.copy(path, input_dir)
        file_stream = landing.watch_log_folder(spark, str(input_dir))
        landing.load_log_files(file_stream, output_dir).awaitTermination()
    tables = landing.open_log_tables(spark, output_dir)
    expected = run_sql(awkward_dir, streams_sql.STREAM_LOG_FILES)
    assert_same_rows(tables.files.read(), expected)
    assert tables.plays.read().count() == sum(expected["accepted"].to_pylist())
    assert tables.rejected.read().count() == sum(expected["rejected"].to_pylist())


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    for name, days_old in {"fresh.txt": 0, "restored.txt": 400}.items():
        (input_dir / name).write_text("obs_id\n1\n")
        os.utime(input_dir / name, (0, time.time() - days_old * 86_400))
        file_stream = landing.watch_log_folder(spark, str(input_dir))
        landing.load_log_files(file_stream, output_dir).awaitTermination()
    files_df = landing.open_log_tables(spark, output_dir).files.read()
    assert collect_by_key(files_df, "file_name", "rejected") == {
        "fresh.txt": 1,
        "restored.txt": 1,
    }


def test_ingest_supports_processing_time_trigger_and_preserves_session_conf(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    original_conf = spark.conf.getAll

    def write_batch(*ids):
        plays_df = frame(
            spark, [{"obs_id": n, "ts": at(n)} for n in ids], FEED_PLAY_SCHEMA
        )
        plays_df.write.parquet(input_dir, mode="append")

    write_batch(1, 2, 2)
    feed_stream = spark.readStream.schema(FEED_PLAY_SCHEMA).parquet(input_dir)
    query = landing.ingest_plays(
        feed_stream, str(tmp_path), trigger={"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        write_batch(2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    ingested_df = landing.ingested_plays(spark, str(tmp_path)).read()
    assert collect_by_key(ingested_df, "obs_id", "ts") == {n: at(n) for n in (1, 2, 3)}
    assert all("/play_date=2024-01-06/" in path for path in ingested_df.inputFiles())
    assert spark.conf.getAll == original_conf


def test_scoring_does_not_broadcast_all_titles_for_each_batch(
    spark, tmp_path, monkeypatch
):
    # Synthetic plays: only the second half of the titles are skipped.
    train_plays = [
        {
            "obs_id": n,
            TRACK: f"title {n}",
            "reason_end": "fwdbtn" if n >= 100 else "trackdone",
        }
        for n in range(200)
    ]
    feed = [
        {"obs_id": 1000 + n, TRACK: f"title {n}", "sent_at": at(0)} for n in (10, 170)
    ]
    data_dir = awkward_data.write_tables(
        tmp_path, {"train_plays": train_plays, "play_feed": feed}
    )
    joins, original_append = [], AppendTable.append

    def spy_append(table, df, version=None):
        joins.extend(
            line
            for line in get_physical_plan(df).splitlines()
            if f"Join [{TRACK}" in line
        )
        original_append(table, df, version)

    monkeypatch.setattr(AppendTable, "append", spy_append)
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, broadcast_conf):
        scored_df = streams.stream_score_plays(
            spark, data_dir, settings=Settings(n_trees=1)
        )
    probabilities = collect_by_key(scored_df, "obs_id", "pred_proba")
    assert probabilities[1010] < 0.5 < probabilities[1170]
    # The empty catalog is still broadcast, but the title encoding table is not.
    assert sorted("Broadcast" in join for join in joins) == [False, True]
