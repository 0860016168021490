"""Listening-history features: gaps, sessions, repeat counts and daypart counts.

Each listener's plays are ordered by timestamp (nulls last), then by id. A play with a null listener
has a gap of 0 and no other history features. Each function shuffles the plays once and handles
skew by splitting very large histories into chunks; see `earshot.operators.ordered`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.context import daypart_indicator_exprs
from earshot.functions.clock import MICROS_PER_SECOND
from earshot.operators.ordered import (
    WindowAggregate,
    PriorOccurrences,
    count_preceding,
    group_sum,
    max_preceding,
    next_non_null_monotonic,
    scan_ordered_groups,
    sum_preceding,
)
from earshot.schemas import ARTIST, PLAY_ID, TRACK, USER

# A gap strictly longer than this ends a session.
SESSION_GAP_SECONDS = 1800

SESSION_COLUMNS = ("ts_diff", "new_session", "session_id", "session_pos", "session_len")
REPEAT_COUNTS = {
    "user_track_count": PriorOccurrences(TRACK),
    "user_artist_count": PriorOccurrences(ARTIST),
}

_MAX_TIME_SENTINEL = 2**63 - 1
_GAP_MICROS = (
    f"IF({USER} IS NULL, 0, zeroifnull(unix_micros(ts) - unix_micros(_previous_ts)))"
)


def scan_histories(
    plays: DataFrame, *steps: Mapping[str, WindowAggregate], **repeats: PriorOccurrences
) -> DataFrame:
    """Run `scan_ordered_groups` over each listener's plays, ordered by timestamp and id."""
    with_sort_key = plays.withColumn(
        "_time", F.expr(f"coalesce(unix_micros(ts), {_MAX_TIME_SENTINEL})")
    )
    return scan_ordered_groups(
        with_sort_key, [USER], ["_time", PLAY_ID], *steps, **repeats
    ).drop("_time")


def add_gaps(plays: DataFrame) -> DataFrame:
    """Add the gap since the previous play, in seconds (`ts_diff`) and microseconds (`gap_micros`).

    The gap is 0 for a listener's first play and when either timestamp is null.
    """
    return scan_histories(plays, {"_previous_ts": max_preceding("ts")}).selectExpr(
        *plays.columns,
        f"{_GAP_MICROS} AS gap_micros",
        f"gap_micros / {MICROS_PER_SECOND} AS ts_diff",
    )


def add_previous_play(plays: DataFrame, *columns: str) -> DataFrame:
    """Add a `previous` struct holding `columns` from the previous play in the same session."""
    previous_play = max_preceding(
        f"struct(_time, {PLAY_ID}, ts, struct({', '.join(columns)}) AS play)"
    )
    scanned = scan_histories(plays, {"_before": previous_play}).withColumn(
        "_previous_ts", F.col("_before.ts")
    )
    is_first = f"{USER} IS NULL OR {_is_session_start_expr(SESSION_GAP_SECONDS)}"
    return scanned.selectExpr(
        *plays.columns, f"IF({is_first}, NULL, _before.play) AS previous"
    )


def add_sessions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add `SESSION_COLUMNS`. Session ids start at 0 per listener, and positions start at 1."""
    return _scan_sessions(plays, gap_seconds, {})


def add_session_positions(
    plays: DataFrame, gap_thresholds: Mapping[str, int]
) -> DataFrame:
    """Add one session position column per entry of `gap_thresholds` (column name to seconds)."""
    scanned = scan_histories(
        plays,
        {"_index": count_preceding(), "_previous_ts": max_preceding("ts")},
        {
            f"_start_{name}": max_preceding(_session_start_index_expr(gap))
            for name, gap in gap_thresholds.items()
        },
    )
    position_exprs = [
        f"_index - coalesce({_session_start_index_expr(gap)}, _start_{name}, 0) + 1 AS {name}"
        for name, gap in gap_thresholds.items()
    ]
    return scanned.selectExpr(*plays.columns, *position_exprs)


def add_repeat_counts(plays: DataFrame) -> DataFrame:
    """Add the listener's prior play counts for the same title and for the same artist.

    A null title or artist is treated as a regular value, so podcast plays count as repeats of each
    other.
    """
    return nullify_if_no_listener(scan_histories(plays, **REPEAT_COUNTS), REPEAT_COUNTS)


def add_sequence_features(plays: DataFrame) -> DataFrame:
    """Add the session columns and the repeat counts."""
    return _scan_sessions(plays, SESSION_GAP_SECONDS, {}, **REPEAT_COUNTS)


def add_history_features(
    plays: DataFrame,
    more: Mapping[str, WindowAggregate] | None = None,
    **repeats: PriorOccurrences,
) -> DataFrame:
    """Add the sequence features and the listener's daypart counts. Requires `time_of_day`.

    Additional window aggregates (`more`) and occurrence counts (`repeats`) are computed in the
    same pass.
    """
    daypart_counts = {
        name: group_sum(indicator)
        for name, indicator in daypart_indicator_exprs().items()
    }
    window_aggs = {**daypart_counts, **(more or {})}
    return _scan_sessions(
        plays, SESSION_GAP_SECONDS, window_aggs, **REPEAT_COUNTS, **repeats
    )


def nullify_if_no_listener(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(f"IF({USER} IS NULL, NULL, {name})") for name in columns}
    )


def _is_session_start_expr(gap_seconds: int) -> str:
    return f"{_GAP_MICROS} > {gap_seconds * MICROS_PER_SECOND}"


def _session_start_index_expr(gap_seconds: int) -> str:
    return f"IF({_is_session_start_expr(gap_seconds)}, _index, NULL)"


def _scan_sessions(
    plays: DataFrame,
    gap_seconds: int,
    more: Mapping[str, WindowAggregate],
    **repeats: PriorOccurrences,
) -> DataFrame:
    """Sessionize plays. A session spans from its start index to the next session's start index."""
    start_flag = f"int({_is_session_start_expr(gap_seconds)})"
    start_index = _session_start_index_expr(gap_seconds)
    position_aggs = {
        "_index": count_preceding(),
        "_plays": group_sum("1"),
        "_previous_ts": max_preceding("ts"),
    }
    boundary_aggs = {
        "_earlier_openings": sum_preceding(start_flag),
        "_last_opening": max_preceding(start_index),
        "_next_opening": next_non_null_monotonic(start_index),
    }
    session_start = f"coalesce({start_index}, _last_opening, 0)"
    sessions = scan_histories(
        plays, {**position_aggs, **more}, boundary_aggs, **repeats
    ).selectExpr(
        "*",
        f"{_GAP_MICROS} / {MICROS_PER_SECOND} AS ts_diff",
        f"{start_flag} AS new_session",
        f"_earlier_openings + {start_flag} AS session_id",
        f"_index - {session_start} + 1 AS session_pos",
        f"coalesce(_next_opening, _plays) - {session_start} AS session_len",
    )
    listener_cols = ["session_id", "session_pos", "session_len", *more, *repeats]
    return nullify_if_no_listener(sessions, listener_cols).drop(
        *position_aggs, *boundary_aggs
    )
