"""Replay quarantined log lines into the play table using a more lenient format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.lookup import exclude_existing_keys
from earshot.schemas import PLAY_ID
from earshot.session import run_concurrently
from earshot.sources.play_logs import (
    LINE_KEY,
    LogFormat,
    validate_lines,
    filter_header_lines,
)
from earshot.storage.workspace import stage, staging_scope
from earshot.streaming.landing import open_log_tables

# Accepts times without seconds, offsets without a colon, and day-first spreadsheet dates.
LENIENT_FORMAT = LogFormat(
    required_columns=(PLAY_ID, "ts"),
    time_patterns=(
        *[
            f"yyyy-MM-dd'{separator}'HH:mm{suffix}"
            for separator in "T "
            for suffix in ("", "XXX", "[:ss[.SSSSSS]]XX")
        ],
        "dd/MM/yyyy HH:mm",
    ),
)


class QuarantinedLog:
    """A play table and its quarantine table. Each replay commits a version to both, plays first."""

    def __init__(self, spark: SparkSession, folder: str):
        tables = open_log_tables(spark, folder)
        self.spark = spark
        self.plays = tables.plays
        self.quarantine = tables.rejected

    @staging_scope()
    def load(self, lines: DataFrame) -> None:
        """Initialize both tables using strict validation, unless they already exist."""
        if not (self.plays.exists() and self.quarantine.exists()):
            validated = validate_lines(lines)
            writes = (
                lambda: self.plays.replace(validated.plays, 0),
                lambda: self.quarantine.replace(validated.rejected, 0),
            )
            run_concurrently(self.spark, writes)

    @staging_scope()
    def replay(self, lines: DataFrame, log_format: LogFormat = LENIENT_FORMAT) -> None:
        """Revalidate quarantined lines using the headers in `lines`. Existing plays are unchanged.

        Safe to retry after a failure between the two writes: the retry finds its plays already
        committed.
        """
        version = self.quarantine.version()
        quarantined_df = self.quarantine.read(version).drop("reason")
        headers = filter_header_lines(lines)
        validated = validate_lines(
            stage(headers.unionByName(quarantined_df)), log_format
        )
        self.plays.append(
            exclude_existing_keys(validated.plays, self.plays.read(version), PLAY_ID),
            version + 1,
        )

        join_keys = list(LINE_KEY)
        remaining_df = (
            quarantined_df.join(
                self.plays.appended_since(version), join_keys, "left_anti"
            )
            .join(validated.rejected.select(*join_keys, "reason"), join_keys, "left")
            .withColumn("reason", F.coalesce("reason", F.lit("duplicate_id")))
        )
        self.quarantine.replace(remaining_df, version + 1)
