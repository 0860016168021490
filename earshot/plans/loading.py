"""Queries that load, union and sample the play logs and catalogs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from earshot.features.context import add_labels, parse_offline_time
from earshot.jobs.recovery import LENIENT_FORMAT, QuarantinedLog
from earshot.operators.reshape import flatten, union_all
from earshot.operators.sampling import sample_at_most, sample_fraction
from earshot.schemas import OUTCOME, PLAY_ID, USER
from earshot.session import run_concurrently
from earshot.sources import catalogs
from earshot.sources.play_logs import LINE_KEY, LogFormat, load_logs
from earshot.sources.sinks import write_history
from earshot.sources.stored import (
    read_all_plays,
    read_table,
    read_training_plays,
    union_logs,
)
from earshot.storage.workspace import new_staging_path

SAMPLE_SEED = 1234
SAMPLE_FRACTION = 0.25
CATALOG_SAMPLE_SIZES = (0, 100, 20500)


def load_play_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw log lines into a typed plays table and quarantine invalid lines."""
    lines_df = read_table(spark, data_dir, "log_lines")
    return load_logs(
        spark, lines_df, output_dir or new_staging_path(spark, "logs")
    ).plays


def rejected_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines quarantined by the log loader, each with the first check it failed."""
    lines_df = read_table(spark, data_dir, "log_lines")
    return load_logs(
        spark, lines_df, output_dir or new_staging_path(spark, "logs")
    ).rejected


def replay_quarantine_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_format: LogFormat = LENIENT_FORMAT,
) -> DataFrame:
    """Reprocess quarantined lines with a more lenient format and report the result for each."""
    lines_df = read_table(spark, data_dir, "log_lines")
    log = QuarantinedLog(spark, output_dir or new_staging_path(spark, "replay"))
    log.load(lines_df)
    log.replay(lines_df, log_format)
    join_keys = list(LINE_KEY)
    before_df = log.quarantine.read(0).selectExpr(*join_keys, "reason AS old_reason")
    after_df = log.quarantine.read().selectExpr(*join_keys, "reason AS new_reason")
    recovered_df = log.plays.appended_since(0).select(
        *join_keys, PLAY_ID, "ts", USER, OUTCOME
    )
    return before_df.join(after_df, join_keys, "left").join(
        recovered_df, join_keys, "left"
    )


def load_track_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fetched track documents into a flat table and quarantine unreadable files."""
    return _load_catalog(spark, data_dir, catalogs.TRACKS, output_dir)


def load_episode_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fetched episode documents into a flat table and quarantine unreadable files."""
    return _load_catalog(spark, data_dir, catalogs.EPISODES, output_dir)


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored track documents to one column per scalar field, including IDs and URLs."""
    flattened_df = flatten(
        catalogs.read_stored_documents(spark, data_dir, catalogs.TRACKS)
    )
    array_cols = [
        field.name
        for field in flattened_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return flattened_df.drop(*array_cols)


def stack_play_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs, with a source column, parsed offline timestamps and all three labels."""
    return add_labels(parse_offline_time(read_all_plays(spark, data_dir)))


def sample_training_plays(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Union a deterministic training log sample with the full test log, for cheap trial runs."""
    sampled_df = sample_fraction(
        read_training_plays(spark, data_dir), PLAY_ID, fraction, seed
    )
    combined_df = union_logs(sampled_df, read_table(spark, data_dir, "test_plays"))
    return combined_df.select(PLAY_ID, "source", USER, "ts", OUTCOME)


def sample_catalog_files(
    spark: SparkSession,
    data_dir: str,
    sizes: tuple[int, ...] = CATALOG_SAMPLE_SIZES,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """List the fetched files a load would read for each file limit in `sizes` (0 is unlimited)."""
    files_df = read_table(spark, data_dir, "catalog_files")

    def sample_files(size: int) -> DataFrame:
        sampled_df = (
            sample_at_most(files_df, "file_name", size, seed) if size else files_df
        )
        kind = catalogs.infer_file_kind().alias("kind")
        return sampled_df.select(F.lit(size).alias("max_files"), "file_name", kind)

    return union_all(
        run_concurrently(spark, [partial(sample_files, size) for size in sizes])
    )


def sorted_listening_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all plays sorted by user and time, and return each play's position in that order."""
    path = f"{output_dir or new_staging_path(spark, 'history')}/listening_history"
    history_df = write_history(read_all_plays(spark, data_dir), path)
    return history_df.select(PLAY_ID, "position", USER, "ts")


def _load_catalog(
    spark: SparkSession,
    data_dir: str,
    kind: catalogs.CatalogKind,
    output_dir: str | None,
) -> DataFrame:
    files_df = read_table(spark, data_dir, "catalog_files")
    return catalogs.load_catalog(
        spark, files_df, kind, output_dir or new_staging_path(spark, "catalog")
    )
