"""Point-in-time listener features, for models that must avoid leakage from future plays.

Each feature uses only strictly earlier plays, ordered by timestamp and id, so appending later plays
never changes existing rows. A play with a null listener or timestamp gets null features and does
not contribute to the features of other plays.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.context import add_local_time
from earshot.functions.clock import DAYPARTS, MICROS_PER_SECOND
from earshot.operators.ordered import (
    max_preceding,
    next_non_null_monotonic,
    scan_ordered_groups,
    sum_preceding,
)
from earshot.operators.reshape import union_all
from earshot.schemas import ARTIST, PLAY_ID, TRACK, USER
from earshot.session import run_concurrently
from earshot.storage.workspace import stage

# Lookback window of each rolling count, in seconds. The lower bound is inclusive.
LOOKBACK_SECONDS = {
    "plays_1h": 3_600,
    "plays_24h": 86_400,
    "plays_7d": 604_800,
    "artists_7d": 604_800,
}
PRIOR_COUNTS = {f"prior_{daypart}": daypart for daypart in DAYPARTS}

_ARTIST_COUNT_COLUMN = "artists_7d"
_TIME_ORDER_COLUMNS = ("time", PLAY_ID)


def compute_point_in_time_features(plays: DataFrame) -> DataFrame:
    """Compute `PRIOR_COUNTS`, the `LOOKBACK_SECONDS` counts and `seconds_since_title` per play.

    A sliding window would require all of a listener's plays in one task. Instead, each play
    increments the counts, and an expiry event decrements them when the play leaves the lookback
    window. Running sums over these events can be computed in chunks. For the distinct artist
    count, an artist's plays are grouped into runs whose gaps fit within the lookback window, and
    the artist is counted from the first play of a run until the last one expires.
    """
    has_user_and_ts = F.isnotnull(USER) & F.isnotnull("ts")
    timed = add_local_time(plays.filter(has_user_and_ts)).withColumn(
        "time", F.unix_micros("ts")
    )
    counts_df, recency_df = run_concurrently(
        plays.sparkSession,
        [
            partial(_compute_running_counts, timed),
            partial(_compute_time_since_title, timed),
        ],
    )
    return union_all(
        [
            counts_df.join(recency_df, PLAY_ID, "left"),
            plays.filter(~has_user_and_ts).select(PLAY_ID),
        ]
    )


def _compute_running_counts(timed: DataFrame) -> DataFrame:
    lookback_micros = {
        name: seconds * MICROS_PER_SECOND for name, seconds in LOOKBACK_SECONDS.items()
    }
    with_lag_lead = scan_ordered_groups(
        timed.select(USER, ARTIST, *_TIME_ORDER_COLUMNS, "time_of_day"),
        [USER, ARTIST],
        _TIME_ORDER_COLUMNS,
        {"before": max_preceding("time"), "after": next_non_null_monotonic("time")},
    )
    run_boundary_exprs = [
        f"isnotnull({ARTIST}) AND nvl(abs({neighbor_col} - time) > {lookback_micros[_ARTIST_COUNT_COLUMN]}, true) AS {name}"
        for neighbor_col, name in (("before", "opens_run"), ("after", "ends_run"))
    ]
    runs = stage(
        with_lag_lead.selectExpr(
            USER, *_TIME_ORDER_COLUMNS, "time_of_day", *run_boundary_exprs
        )
    )

    # Play events have a null `expires`, so they sort before expiry events with the same timestamp.
    expiry_args = ", ".join(
        f"'{name}', time + {lookback}" for name, lookback in lookback_micros.items()
    )
    events = (
        runs.selectExpr(
            "*",
            f"stack({len(lookback_micros) + 1}, NULL, time, {expiry_args}) AS (expires, at)",
        )
        .filter(f"ends_run OR NOT expires <=> '{_ARTIST_COUNT_COLUMN}'")
        .drop("time", "ends_run")
    )
    increments = dict.fromkeys(LOOKBACK_SECONDS, "1") | {
        _ARTIST_COUNT_COLUMN: "int(opens_run)"
    }
    increments |= {
        name: f"int(time_of_day = '{daypart}')"
        for name, daypart in PRIOR_COUNTS.items()
    }
    running_sums = {
        name: sum_preceding(
            f"IF(expires IS NULL, {increment}, -int(expires = '{name}'))"
        )
        for name, increment in increments.items()
    }
    scanned = scan_ordered_groups(
        events, [USER], ["at", "expires", PLAY_ID], running_sums
    )
    return scanned.filter("expires IS NULL").select(
        PLAY_ID, *PRIOR_COUNTS, *LOOKBACK_SECONDS
    )


def _compute_time_since_title(timed: DataFrame) -> DataFrame:
    track_plays = timed.select(USER, TRACK, *_TIME_ORDER_COLUMNS).dropna(subset=TRACK)
    scanned = scan_ordered_groups(
        track_plays,
        [USER, TRACK],
        _TIME_ORDER_COLUMNS,
        {"before": max_preceding("time")},
    )
    return scanned.selectExpr(
        PLAY_ID, f"(time - before) / {MICROS_PER_SECOND} AS seconds_since_title"
    )
