"""Streaming jobs backfilled from stored tables. Each query returns the job's output table.

Rerunning a query with the same `output_dir` processes only the plays or files not yet delivered.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.features.enrichment import Catalogs
from earshot.features.holdout import TRAIN
from earshot.features.table import CATALOG_COLUMNS
from earshot.model.classifier import Settings, fit
from earshot.model.inputs import Examples
from earshot.model.store import ModelStore
from earshot.schemas import ARTIST, OUTCOME, PLAY_ID, TRACK, USER
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.stored import (
    read_all_plays,
    read_feed,
    read_table,
    read_training_plays,
)
from earshot.storage.progress import Progress
from earshot.storage.workspace import new_staging_path
from earshot.streaming import aggregates, histories, landing
from earshot.streaming.backfill import (
    backfill,
    split_by_range,
    split_by_file,
    filter_undelivered,
)


def stream_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw log files as they arrive and return the load results per file."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    batches = _new_file_batches(read_table(spark, data_dir, "log_lines"), output_dir)
    backfill(batches, landing.load_log_files, output_dir)
    return landing.open_log_tables(spark, output_dir).files.read()


def stream_ingest_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into a table partitioned by day, deduplicating redelivered plays."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    backfill(
        _feed_batches_by_sent_at(spark, data_dir, output_dir),
        landing.ingest_plays,
        output_dir,
    )
    return landing.ingested_plays(spark, output_dir).read()


def stream_enrich_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming feed plays with catalog fields, operating system and local time."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    catalogs = Catalogs.of(
        *read_stored_catalogs(spark, data_dir), landing.ENRICHMENT_COLUMNS
    )
    job = partial(landing.enrich_plays, catalogs=catalogs)
    backfill(_feed_batches_by_sent_at(spark, data_dir, output_dir), job, output_dir)
    return landing.enriched_plays(spark, output_dir).read()


def stream_catalog_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a lookup table with one document per title as catalog files arrive."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    batches = _new_file_batches(
        read_table(spark, data_dir, "catalog_files"), output_dir
    )
    backfill(batches, aggregates.track_title_lookup, output_dir)
    return aggregates.title_lookup(spark, output_dir).read()


def stream_hourly_skip_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the feed's hourly skip rate per platform, including late-arriving plays."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    batches = _feed_batches_by_sent_at(spark, data_dir, output_dir)
    backfill(batches, aggregates.track_hourly_skip_rates, output_dir)
    return aggregates.hourly_skip_rates(spark, output_dir).read()


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain listener profiles from the feed: time-of-day activity, skips and latest device."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    batches = _feed_batches_by_sent_at(spark, data_dir, output_dir)
    backfill(batches, aggregates.track_listener_profiles, output_dir)
    return aggregates.listener_profiles(spark, output_dir).read()


def stream_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize training plays incrementally as they arrive in log order."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    plays = read_training_plays(spark, data_dir).select(PLAY_ID, USER, "ts", OUTCOME)
    backfill(
        _play_batches_by_id(plays, output_dir), histories.track_sessions, output_dir
    )
    return histories.open_sessions_table(spark, output_dir).read()


def stream_repetition_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the listener's prior plays of the track and artist for each incoming training play."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    plays = read_training_plays(spark, data_dir).select(PLAY_ID, USER, TRACK, ARTIST)
    backfill(
        _play_batches_by_id(plays, output_dir), histories.count_repeats, output_dir
    )
    return histories.repeat_counts(spark, output_dir).read()


def stream_score_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit and save a model on features available at arrival, then score the feed's new plays."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    store = ModelStore(spark, f"{output_dir}/model")
    logged_plays = read_all_plays(spark, data_dir)
    catalogs = read_stored_catalogs(spark, data_dir)

    def train_and_publish_model() -> None:
        codes_folder = store.new_codes_folder()
        examples = Examples.build(logged_plays, *catalogs, codes_folder)
        online_examples = examples.without(
            histories.FEATURES_UNAVAILABLE_ON_ARRIVAL
        ).staged()
        store.publish(
            store.save(
                fit(online_examples.split(TRAIN), online_examples.inputs, settings),
                codes_folder,
            )
        )

    # Train only once so that a resumed stream keeps the model it started with.
    Progress(spark, f"{output_dir}/progress").once("model", train_and_publish_model)
    scorer = histories.ArrivalScorer(
        store, logged_plays, Catalogs.of(*catalogs, CATALOG_COLUMNS)
    )
    backfill(
        _feed_batches_by_sent_at(spark, data_dir, output_dir), scorer.start, output_dir
    )
    return histories.predictions(spark, output_dir).read()


def _feed_batches_by_sent_at(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[DataFrame]:
    return split_by_range(
        filter_undelivered(read_feed(spark, data_dir), PLAY_ID, output_dir), "sent_at"
    )


def _play_batches_by_id(plays: DataFrame, output_dir: str) -> list[DataFrame]:
    return split_by_range(filter_undelivered(plays, PLAY_ID, output_dir), PLAY_ID)


def _new_file_batches(rows: DataFrame, output_dir: str) -> list[DataFrame]:
    return split_by_file(filter_undelivered(rows, "file_name", output_dir))
