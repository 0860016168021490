"""Incrementally maintained tables derived from the stored play log.

A derived table is committed with the version number of the log it reflects, so `refresh` knows
exactly which changes are pending and is safe to retry after a failure at any point.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.features.history import add_sequence_features
from earshot.functions.clock import utc_date
from earshot.operators.lookup import skew_safe_semi_join
from earshot.reports.skip_rates import (
    skip_rates_by_artist,
    skip_count_aggregates,
    skip_count_rollups,
    with_skip_rate,
)
from earshot.schemas import ARTIST, OUTCOME, PLAY_ID, TRACK, USER
from earshot.storage.layouts import listener_bucket, month_partition
from earshot.storage.tables import NO_VERSION, REMOVED, KeyedTable
from earshot.storage.workspace import stage


class DerivedTable(ABC):
    """Base class for tables derived from the play log.

    Subclasses declare their schema, key and input `log_columns`, and implement `build` and
    `changes`. The log must be either unpartitioned or partitioned by `log_part`.
    """

    log_columns: tuple[str, ...]
    schema: str
    key: str
    partition_by: tuple[str, ...] = ()

    def __init__(self, log: KeyedTable, path: str):
        self.log = log
        self.table = KeyedTable(
            log.spark, path, self.schema, [self.key], self.partition_by
        )

    @staticmethod
    def log_part() -> Column | None:
        """Return a log partition expression such that a change affects only its own partition."""
        return None

    def plays_around(self, changed_df: DataFrame) -> DataFrame:
        """Read the log partitions that contain the plays in `changed_df`."""
        return self.log.read(
            parts=None if self.log.part is None else self.log.parts_of(changed_df)
        )

    def refresh(self) -> None:
        """Update the table to the log's latest version."""
        table_version = self.table.version()
        log_version = self.log.version()
        if table_version == log_version:
            return
        if table_version == NO_VERSION or self.log.replaced_since(table_version):
            self.table.replace(self.build(self.log.read()), log_version)
        else:
            self.table.merge(
                self.changes(*self.log.changes_since(table_version)), log_version
            )

    @abstractmethod
    def build(self, plays: DataFrame) -> DataFrame:
        """Compute the full table from all plays."""

    @abstractmethod
    def changes(self, old_plays: DataFrame, new_plays: DataFrame) -> DataFrame:
        """Compute the rows to merge after `new_plays` have replaced `old_plays` in the log."""


class ArtistTotals(DerivedTable):
    """Plays and skips per artist, updated with deltas so unchanged plays are never recounted."""

    log_columns = (PLAY_ID, ARTIST, OUTCOME)
    schema = "artist string, plays bigint, skips bigint, skip_rate double"
    key = "artist"

    def build(self, plays: DataFrame) -> DataFrame:
        return skip_rates_by_artist(plays)

    def changes(self, old_plays: DataFrame, new_plays: DataFrame) -> DataFrame:
        increments = skip_rates_by_artist(new_plays).selectExpr(
            "artist", "plays", "skips"
        )
        decrements = skip_rates_by_artist(old_plays).selectExpr(
            "artist", "-plays", "-skips"
        )
        deltas = (
            increments.union(decrements).groupBy("artist").agg(*skip_count_rollups())
        )
        stored_df = self.table.read().selectExpr(
            "artist", "plays AS old_plays", "skips AS old_skips"
        )
        totals = deltas.join(stored_df, "artist", "left").selectExpr(
            "artist",
            "plays + zeroifnull(old_plays) AS plays",
            "skips + zeroifnull(old_skips) AS skips",
        )
        return totals.selectExpr(
            "*", "try_divide(skips, plays) AS skip_rate", f"plays = 0 AS {REMOVED}"
        )


class DailyRollup(DerivedTable):
    """Distinct users, plays and skips per UTC day.

    Distinct counts are not additive, so each day affected by a change is recomputed and marked
    `rewritten`.
    """

    log_columns = (PLAY_ID, "ts", USER, OUTCOME)
    schema = (
        "play_date date, users bigint, plays bigint, skips bigint, skip_rate double, "
        "rewritten boolean"
    )
    key = "play_date"
    partition_by = ("play_date",)

    @staticmethod
    def log_part() -> Column:
        return month_partition("ts")

    def build(self, plays: DataFrame) -> DataFrame:
        return self._spread(
            self._count(self._dated(plays)).withColumn("rewritten", F.lit(False))
        )

    def changes(self, old_plays: DataFrame, new_plays: DataFrame) -> DataFrame:
        changed_df = self._dated(old_plays.union(new_plays))
        affected_days = stage(
            changed_df.groupBy("play_date").agg(F.min("ts").alias("ts"))
        )
        dates = affected_days.select("play_date")
        plays = skew_safe_semi_join(
            self._dated(self.plays_around(affected_days)), dates, spread_by=[PLAY_ID]
        )
        daily_counts = self._spread(dates.join(self._count(plays), "play_date", "left"))
        return daily_counts.selectExpr(
            "*", "true AS rewritten", f"plays IS NULL AS {REMOVED}"
        )

    @staticmethod
    def _spread(daily_df: DataFrame) -> DataFrame:
        """Repartition so that the per-day files are written in parallel rather than by one task."""
        return daily_df.repartition(
            daily_df.sparkSession.sparkContext.defaultParallelism
        )

    @staticmethod
    def _dated(plays: DataFrame) -> DataFrame:
        return plays.filter("ts IS NOT NULL").withColumn("play_date", utc_date("ts"))

    @staticmethod
    def _count(dated_plays: DataFrame) -> DataFrame:
        user_count = F.count_distinct(USER).alias("users")
        return with_skip_rate(
            dated_plays.groupBy("play_date").agg(user_count, *skip_count_aggregates())
        )


class SequenceFeatures(DerivedTable):
    """Session and repetition features per play.

    A late-arriving play can renumber all later ones, so the full history of each user with a
    changed play is recomputed. Only rows whose values changed are written.
    """

    log_columns = (PLAY_ID, "ts", USER, TRACK, ARTIST)
    schema = (
        f"{PLAY_ID} bigint, ts_diff double, session_id bigint, session_pos bigint, "
        "session_len bigint, user_track_count bigint, user_artist_count bigint"
    )
    key = PLAY_ID

    @staticmethod
    def log_part() -> Column:
        return listener_bucket()

    @property
    def values(self) -> list[str]:
        return self.table.columns[1:]

    def build(self, plays: DataFrame) -> DataFrame:
        return add_sequence_features(plays.select(*self.log_columns))

    def changes(self, old_plays: DataFrame, new_plays: DataFrame) -> DataFrame:
        # A play that was redelivered unchanged appears in both inputs, so its count is 2.
        changed_df = (
            old_plays.union(new_plays)
            .groupBy(*self.log_columns)
            .count()
            .filter("count = 1")
        )
        affected_users = stage(changed_df.select(USER).distinct())
        histories = skew_safe_semi_join(
            self.plays_around(affected_users), affected_users, spread_by=[PLAY_ID]
        )
        affected_plays = stage(
            histories.union(new_plays.filter(F.isnull(USER))).select(*self.log_columns)
        )
        values_struct = f"struct({', '.join(self.values)})"
        # With few affected plays, the semi-join keeps the other stored rows out of the shuffle.
        affected_features = self.table.read().join(affected_plays, PLAY_ID, "left_semi")
        stored_df = affected_features.selectExpr(PLAY_ID, f"{values_struct} AS stored")
        joined_df = self.build(affected_plays).join(stored_df, PLAY_ID, "left")
        return joined_df.filter(f"NOT stored <=> {values_struct}")
