"""Stateful jobs that depend on listener history: sessionization, repeat counts and scoring.

State is stored in keyed tables and combined with each micro-batch using standard Spark operators.
A per-key state function would send all of a high-volume listener's plays to one task, and Spark's
session windows drop late plays.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.features.context import DAYPART_COUNTS, add_context
from earshot.features.enrichment import Catalogs
from earshot.features.history import (
    REPEAT_COUNTS,
    SESSION_GAP_SECONDS,
    add_gaps,
    nullify_if_no_listener,
)
from earshot.functions.clock import MICROS_PER_SECOND
from earshot.model.store import ModelStore
from earshot.operators.lookup import exclude_existing_keys, small_broadcasts
from earshot.operators.ordered import scan_ordered_groups
from earshot.operators.reshape import union_all
from earshot.reports.skip_rates import skip_count_aggregates, skip_count_rollups
from earshot.schemas import (
    ARTIST,
    INTEGER,
    OUTCOME,
    PLAY_ID,
    TEXT,
    TRACK,
    USER,
    build_struct,
)
from earshot.sources.sinks import PREDICTION_SCHEMA
from earshot.storage.layouts import listener_bucket, month_partition
from earshot.storage.tables import PART, REMOVED, AppendTable, KeyedTable
from earshot.storage.workspace import stage, stage_with_metrics
from earshot.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_plays,
    start_foreach_batch,
)

# Features that require future plays or a listener's full history.
FEATURES_UNAVAILABLE_ON_ARRIVAL = (
    "session_pos",
    "session_len",
    *DAYPART_COUNTS,
    *REPEAT_COUNTS,
)

_REPEAT_KEY = (USER, TRACK, ARTIST)


def open_sessions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = f"{USER} string, started_at timestamp, ended_at timestamp, plays bigint, skips bigint"
    keys = [USER, "started_at"]
    return KeyedTable(
        spark, f"{output_dir}/sessions", schema, keys, part=month_partition("ended_at")
    )


def track_sessions(
    plays: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain the sessions table. A late play may extend a session or merge two sessions."""
    table = open_sessions_table(plays.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(_compute_session_changes(table, batch_df, gap_seconds), batch_id)

    valid_plays_df = plays.select(USER, "ts", OUTCOME).dropna(subset=[USER, "ts"])
    return start_foreach_batch(valid_plays_df, write_batch, table, trigger)


def _compute_session_changes(
    table: KeyedTable, plays: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return upserts for new or updated sessions and tombstones for the sessions merged into them.

    A listener's plays in the same `gap_seconds`-wide time bucket always share a session, so they
    are pre-aggregated by bucket. This bounds the intervals per listener regardless of play volume
    (under 18,000 a year), so a regular window function can merge them.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    time_bucket = F.floor(F.unix_seconds("ts") / gap_seconds).alias("slot")
    agg_exprs = (
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        *skip_count_aggregates(),
    )
    intervals_df, time_bounds = stage_with_metrics(
        plays.groupBy(USER, time_bucket).agg(*agg_exprs).drop("slot"),
        first=F.min(F.unix_micros("started_at")) - gap_micros,
        last=F.max(F.unix_micros("ended_at")) + gap_micros,
    )
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(time_bounds[bound] or 0))
        for bound in ("first", "last")
    )
    stored_df = table.read(parts=F.col(PART) >= month_partition(min_ts)).filter(
        (F.col("ended_at") >= min_ts) & (F.col("started_at") <= max_ts)
    )
    listener_bounds_df = intervals_df.groupBy(USER).agg(
        F.expr(f"min(unix_micros(started_at)) - {gap_micros} AS reach_from"),
        F.expr(f"max(unix_micros(ended_at)) + {gap_micros} AS reach_to"),
    )
    candidates_df = stored_df.join(listener_bounds_df, USER).filter(
        "unix_micros(ended_at) >= reach_from AND unix_micros(started_at) <= reach_to"
    )
    combined_df = union_all(
        [
            intervals_df,
            candidates_df.select(*stored_df.columns, F.lit(True).alias("is_stored")),
        ]
    )

    listener_window = Window.partitionBy(USER).orderBy("started_at", "is_stored")
    preceding_window = listener_window.rowsBetween(Window.unboundedPreceding, -1)
    max_prior_end = F.max(F.unix_micros("ended_at")).over(preceding_window)
    session_start = F.expr(
        f"IF(unix_micros(started_at) - reached <= {gap_micros}, NULL, started_at)"
    )
    sessionized_df = combined_df.withColumn("reached", max_prior_end).withColumn(
        "start", F.max(session_start).over(listener_window)
    )

    # Aggregate intervals by session. A stored session whose start changed also emits a tombstone.
    keys_expr = (
        "IF(is_stored AND started_at != start, array(start, started_at), array(start))"
    )
    keyed_df = sessionized_df.selectExpr("*", f"explode({keys_expr}) AS key")
    return keyed_df.groupBy(USER, F.col("key").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"),
        *skip_count_rollups(),
        F.expr(f"bool_and(key != start) AS {REMOVED}"),
    )


def repeat_counts(spark: SparkSession, output_dir: str) -> AppendTable:
    schema = ", ".join(f"{name} bigint" for name in (PLAY_ID, *REPEAT_COUNTS))
    return AppendTable(spark, f"{output_dir}/repeat_counts", schema)


def count_repeats(
    plays: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append, for each play, the listener's prior play counts for its track and artist.

    Each micro-batch reads and upserts only the stored totals that it affects. Plays are expected in
    ID order: counts are never revised, so an out-of-order play is treated as the most recent.
    """
    spark = plays.sparkSession
    table = repeat_counts(spark, output_dir)
    schema = build_struct(
        **dict.fromkeys(_REPEAT_KEY, TEXT), **dict.fromkeys(REPEAT_COUNTS, INTEGER)
    )
    totals_table = KeyedTable(
        spark,
        f"{output_dir}/repeat_totals",
        schema,
        _REPEAT_KEY,
        part=listener_bucket(),
    )
    weighted_counts = {
        name: replace(spec, weight=name) for name, spec in REPEAT_COUNTS.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_plays_df = batch_df.withColumns(dict.fromkeys(REPEAT_COUNTS, F.lit(1)))
        prior_totals_df = totals_table.read_keys(
            _compute_repeat_totals(new_plays_df),
            batch_id - 1,
            totals_table.parts_of(new_plays_df),
        )
        # Stored totals have a null play ID, so they sort before new plays and seed the running sums.
        # The hash tiebreaker orders them so that a skewed listener's totals can be split into ranges.
        combined_df = stage(union_all([new_plays_df, prior_totals_df])).withColumn(
            "tie", F.xxhash64(TRACK, ARTIST)
        )
        counts_df = scan_ordered_groups(
            combined_df, [USER], [PLAY_ID, "tie"], **weighted_counts
        )
        totals_table.merge(_compute_repeat_totals(combined_df), batch_id)
        table.append(
            nullify_if_no_listener(counts_df.dropna(subset=PLAY_ID), REPEAT_COUNTS),
            batch_id,
        )

    return start_foreach_batch(
        plays.select(PLAY_ID, *_REPEAT_KEY), write_batch, table, trigger
    )


def _compute_repeat_totals(df: DataFrame) -> DataFrame:
    """Sum each listener's counts by track (with a null artist) and by artist (with a null track)."""
    stacked_df = union_all(
        df.select(USER, spec.column, name).dropna(subset=[USER, name])
        for name, spec in REPEAT_COUNTS.items()
    )
    return stacked_df.groupBy(*_REPEAT_KEY).agg(
        *[F.sum(name).alias(name) for name in REPEAT_COUNTS]
    )


def predictions(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, f"{output_dir}/predictions", PREDICTION_SCHEMA)


class ArrivalScorer:
    """Scores incoming plays with a saved model that uses none of `FEATURES_UNAVAILABLE_ON_ARRIVAL`.

    The only state is each listener's latest timestamp, initialized from `logged_plays`. A play's
    gap is measured from that timestamp or from an earlier play in the same micro-batch. A play
    older than both gets a gap of 0, like a listener's first play.
    """

    def __init__(self, store: ModelStore, logged_plays: DataFrame, catalogs: Catalogs):
        self.model, self.encoder = store.load()
        self.logged = logged_plays
        self.catalogs = catalogs
        unavailable_features = sorted(
            set(self.model.inputs.scalars) & set(FEATURES_UNAVAILABLE_ON_ARRIVAL)
        )
        if unavailable_features:
            raise ValueError(
                f"the model needs features that a stream lacks: {unavailable_features}"
            )

    def start(
        self, feed: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Append one prediction for each play in the feed that is not already in the logged plays."""
        spark = feed.sparkSession
        table = predictions(spark, output_dir)
        schema = f"{USER} string, ts timestamp"
        state_table = KeyedTable(
            spark, f"{output_dir}/latest_times", schema, [USER], part=listener_bucket()
        )
        # Version n of this table holds the state before batch n.
        state_table.replace(_get_latest_timestamps(self.logged), version=0)

        @small_broadcasts()
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            staged_df, id_bounds = stage_with_metrics(
                batch_df, low=F.min(PLAY_ID), high=F.max(PLAY_ID)
            )
            listeners_df = staged_df.select(USER).distinct()
            prior_state_df = state_table.read_keys(
                listeners_df, batch_id, state_table.parts_of(staged_df)
            )
            logged_df = self.logged.filter(
                F.col(PLAY_ID).between(id_bounds["low"], id_bounds["high"])
            )
            combined_df = stage(
                union_all(
                    [
                        exclude_existing_keys(staged_df, logged_df, PLAY_ID),
                        prior_state_df,
                    ]
                )
            )
            state_table.merge(_get_latest_timestamps(combined_df), batch_id + 1)
            new_plays_df = add_context(add_gaps(combined_df).dropna(subset=PLAY_ID))
            encoded_df = self.encoder.encode(
                new_plays_df, self.catalogs, source=add_context(staged_df)
            )
            table.append(self.model.score(encoded_df), batch_id)

        return start_foreach_batch(
            deduplicate_plays(feed.drop(OUTCOME)), write_batch, table, trigger
        )


def _get_latest_timestamps(plays: DataFrame) -> DataFrame:
    return plays.dropna(subset=[USER, "ts"]).groupBy(USER).agg(F.max("ts").alias("ts"))
