"""Streaming aggregations. Spark manages the state; updated rows are upserted after each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.features.context import DAYPART_COUNTS, build_daypart_profile
from earshot.features.enrichment import deduplicate_documents
from earshot.functions import labels
from earshot.functions.clock import utc_hour_start
from earshot.reports.skip_rates import skip_count_aggregates, with_skip_rate
from earshot.schemas import OUTCOME, PLAY_ID, USER
from earshot.sources.catalogs import (
    CATALOG_KINDS,
    OTHER_KIND,
    CatalogKind,
    infer_file_kind,
    parse_bodies,
)
from earshot.storage.tables import KeyedTable
from earshot.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_plays,
    start_foreach_batch,
)


def hourly_skip_rates(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "window_start timestamp, platform string, plays bigint, skips bigint, skip_rate double"
    keys = ["window_start", "platform"]
    return KeyedTable(spark, f"{output_dir}/hourly_skip_rates", schema, keys)


def track_hourly_skip_rates(
    feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the skip rate per UTC hour and platform."""
    table = hourly_skip_rates(feed.sparkSession, output_dir)
    plays_df = feed.select(PLAY_ID, "ts", "platform", OUTCOME).dropna(
        subset=["ts", "platform"]
    )
    hourly_groups = deduplicate_plays(plays_df).groupBy(
        utc_hour_start("ts").alias("window_start"), "platform"
    )
    return start_foreach_batch(
        with_skip_rate(hourly_groups.agg(*skip_count_aggregates())),
        table.merge,
        table,
        trigger,
    )


def listener_profiles(spark: SparkSession, output_dir: str) -> KeyedTable:
    daypart_ddl = ", ".join(f"{name} bigint" for name in DAYPART_COUNTS)
    schema = f"{USER} string, {daypart_ddl}, skips bigint, last_ts timestamp, last_platform string"
    return KeyedTable(spark, f"{output_dir}/listener_profiles", schema, [USER])


def track_listener_profiles(
    feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain each listener's daypart counts, skip count and most recent platform."""
    table = listener_profiles(feed.sparkSession, output_dir)
    plays_df = deduplicate_plays(
        feed.select(PLAY_ID, "ts", USER, "conn_country", "platform", OUTCOME)
    )
    profiles_df = build_daypart_profile(
        plays_df,
        F.sum(labels.skipped()).alias("skips"),
        F.expr(f"max(IF(ts IS NULL, NULL, struct(ts, {PLAY_ID}, platform))) AS latest"),
    ).selectExpr("*", "latest.ts AS last_ts", "latest.platform AS last_platform")
    return start_foreach_batch(profiles_df, table.merge, table, trigger)


def title_lookup(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        "kind string, name string, file_name string, n_docs bigint, duration_ms bigint, "
        "explicit boolean"
    )
    return KeyedTable(spark, f"{output_dir}/title_lookup", schema, ["kind", "name"])


def track_title_lookup(
    files: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    kinds: Sequence[CatalogKind] = CATALOG_KINDS,
) -> StreamingQuery:
    """Maintain a lookup of the first document per kind and name, skipping malformed files."""
    table = title_lookup(files.sparkSession, output_dir)
    catalog_files_df = files.withColumn("kind", infer_file_kind(kinds)).filter(
        F.col("kind") != OTHER_KIND
    )
    documents_df = parse_bodies(
        catalog_files_df, "name string, duration_ms bigint, explicit boolean"
    )
    deduplicated_df = deduplicate_documents(
        documents_df.drop("body", "readable"), "kind", "name"
    )
    return start_foreach_batch(deduplicated_df, table.merge, table, trigger)
