"""Ingest raw log files, feed plays and enriched plays into append-only tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DateType, StructType

from earshot.features.context import add_context, parse_offline_time
from earshot.features.enrichment import Catalogs
from earshot.functions.clock import utc_date
from earshot.operators.balance import repartition_with_salting
from earshot.operators.reshape import union_all
from earshot.schemas import (
    EPISODE,
    INTEGER,
    OUTCOME,
    PLAY_SCHEMA,
    PLAY_ID,
    TEXT,
    TIMESTAMP,
    TRACK,
    build_struct,
)
from earshot.session import run_concurrently
from earshot.sources import play_logs
from earshot.storage.tables import AppendTable
from earshot.storage.workspace import stage
from earshot.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_plays,
    start_foreach_batch,
)

ENRICHMENT_COLUMNS = (
    "track_file",
    "episode_file",
    "duration_ms",
    "explicit",
    "popularity",
)


def _build_play_schema(**extra_fields: DataType) -> StructType:
    fields = {field.name: field.dataType for field in PLAY_SCHEMA} | {
        "offline_timestamp": TIMESTAMP
    }
    return build_struct(**fields, **extra_fields)


@dataclass(frozen=True)
class LogTables:
    """Output tables for log ingestion: typed plays, quarantined lines and per-file statistics."""

    plays: AppendTable
    rejected: AppendTable
    files: AppendTable


def open_log_tables(spark: SparkSession, output_dir: str) -> LogTables:
    rejected_schema = "file_name string, line_no bigint, reason string, line string"
    file_stats_schema = (
        "file_name string, accepted bigint, rejected bigint, labeled bigint, "
        "first_ts timestamp, last_ts timestamp"
    )
    return LogTables(
        AppendTable(
            spark,
            f"{output_dir}/plays",
            _build_play_schema(file_name=TEXT, line_no=INTEGER),
        ),
        AppendTable(spark, f"{output_dir}/rejected_lines", rejected_schema),
        AppendTable(spark, f"{output_dir}/loaded_files", file_stats_schema),
    )


def watch_log_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of log files moved into `input_dir`, as input for `load_log_files`."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return play_logs.with_file_metadata(
        spark.readStream.option("maxFileAge", "36500d").text(input_dir)
    )


def load_log_files(
    lines: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    log_format: play_logs.LogFormat = play_logs.STANDARD_FORMAT,
) -> StreamingQuery:
    """Validate and load log files, which must arrive complete. Duplicate IDs are checked per file."""
    tables = open_log_tables(lines.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            batch_df
            if "line_no" in batch_df.columns
            else play_logs.add_line_numbers(batch_df)
        )
        validation_result = play_logs.validate_lines(
            numbered_df, log_format, ids_per_file=True
        )
        append_tasks = (
            lambda: tables.plays.append(validation_result.plays, batch_id),
            lambda: tables.rejected.append(validation_result.rejected, batch_id),
        )
        run_concurrently(batch_df.sparkSession, append_tasks)
        appended_dfs = [
            table.appended_since(batch_id - 1)
            for table in (tables.plays, tables.rejected)
        ]
        combined_df = union_all([*appended_dfs, numbered_df.select("file_name")])
        file_stats_df = combined_df.groupBy("file_name").agg(
            F.count(PLAY_ID).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.count(OUTCOME).alias("labeled"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        tables.files.append(file_stats_df, batch_id)

    return start_foreach_batch(lines, write_batch, tables.files, trigger)


def ingested_plays(spark: SparkSession, output_dir: str) -> AppendTable:
    schema = _build_play_schema(sent_at=TIMESTAMP, play_date=DateType())
    return AppendTable(
        spark, f"{output_dir}/ingested_plays", schema, partition_by=["play_date"]
    )


def ingest_plays(
    feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate an at-least-once feed and append its plays to a table partitioned by UTC date."""
    table = ingested_plays(feed.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write one file for a date with a few late plays, but spread a large date across many tasks.
        table.append(
            repartition_with_salting(
                stage(batch_df), ["play_date"], spread_by=[PLAY_ID]
            ),
            batch_id,
        )

    plays_df = parse_offline_time(deduplicate_plays(feed)).withColumn(
        "play_date", utc_date("ts")
    )
    return start_foreach_batch(plays_df, write_batch, table, trigger)


def enriched_plays(spark: SparkSession, output_dir: str) -> AppendTable:
    schema = (
        f"{PLAY_ID} bigint, track_file string, episode_file string, duration_ms bigint, "
        "explicit boolean, popularity bigint, platform_os string, hour int, day_of_week int, "
        "time_of_day string"
    )
    return AppendTable(spark, f"{output_dir}/enriched_plays", schema)


def enrich_plays(
    feed: DataFrame,
    output_dir: str,
    catalogs: Catalogs,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Enrich each play with its operating system, local time and catalog `ENRICHMENT_COLUMNS`."""
    table = enriched_plays(feed.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(add_context(catalogs.enrich(stage(batch_df))), batch_id)

    plays_df = feed.select(PLAY_ID, "ts", "conn_country", "platform", TRACK, EPISODE)
    return start_foreach_batch(deduplicate_plays(plays_df), write_batch, table, trigger)
