"""Reports on listening sessions and on skip rates by user history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.features import history
from earshot.functions import labels
from earshot.operators.ordered import with_row_number
from earshot.operators.roc import threshold_curve
from earshot.reports.skip_rates import skip_rates
from earshot.schemas import ARTIST, OUTCOME, PLAY_ID, TRACK, USER
from earshot.storage.workspace import stage

CANDIDATE_GAPS_SECONDS = (300, 900, 1800, 3600, 28800)


def _filter_non_null_users(plays: DataFrame) -> DataFrame:
    return plays.filter(F.isnotnull(USER))


def summary(plays: DataFrame) -> DataFrame:
    """Return one row per session with its time range, counts, first platform and last outcome."""
    sessions = history.add_sessions(_filter_non_null_users(plays))
    return sessions.groupBy(USER, "session_id").agg(
        F.expr("min(ts) AS started_at"),
        F.expr("max(ts) AS ended_at"),
        F.expr("count(*) AS plays"),
        F.expr(f"count({OUTCOME}) AS labeled"),
        F.sum(labels.skipped()).alias("skips"),
        F.expr(f"count(DISTINCT {ARTIST}) AS artists"),
        F.expr("max(IF(session_pos = 1, platform, NULL)) AS first_platform"),
        F.expr(f"max(IF(session_pos = session_len, {OUTCOME}, NULL)) AS last_reason"),
    )


def gap_sensitivity(
    plays: DataFrame, gaps: Sequence[int] = CANDIDATE_GAPS_SECONDS
) -> DataFrame:
    """Compute session counts and lengths for each candidate inactivity gap, using a single sort.

    Counts are derived from positions: every session has a play at position 1, and all except
    single-play sessions have one at position 2.
    """
    gap_by_column = {f"position_{gap}": gap for gap in gaps}
    metrics_sql = ", ".join(
        f"""named_struct(
            'gap_seconds', {gap},
            'sessions', count_if({position_col} = 1),
            'single_play_sessions', count_if({position_col} = 1) - count_if({position_col} = 2),
            'mean_plays', try_divide(count(*), count_if({position_col} = 1)),
            'max_plays', max({position_col}))"""
        for position_col, gap in gap_by_column.items()
    )
    positions = history.add_session_positions(
        _filter_non_null_users(plays), gap_by_column
    )
    return positions.selectExpr(f"array({metrics_sql}) AS figures").selectExpr(
        "inline(figures)"
    )


def skip_streaks(plays: DataFrame) -> DataFrame:
    """Return every maximal run of consecutive skips within a session.

    Uses gaps and islands: the session position minus the row number among the session's skips is
    constant within a run, so it serves as the grouping key.
    """
    sessions = history.add_sessions(
        _filter_non_null_users(plays).withColumn("skipped", labels.skipped())
    )
    skips = stage(
        sessions.filter("skipped = 1").select(
            PLAY_ID, USER, "session_id", "session_pos"
        )
    )
    ranked = with_row_number(skips, "nth_skip", [USER, "session_id"], ["session_pos"])
    streaks = ranked.groupBy(USER, "session_id", F.expr("session_pos - nth_skip")).agg(
        F.min_by(PLAY_ID, "session_pos").alias("first_obs_id"),
        F.max_by(PLAY_ID, "session_pos").alias("last_obs_id"),
        F.min("session_pos").alias("start_pos"),
        F.count("*").alias("skips"),
    )
    return streaks.select(
        "first_obs_id", "last_obs_id", USER, "session_id", "start_pos", "skips"
    )


def skip_rate_by_position(plays: DataFrame, counted: Column) -> DataFrame:
    """Compute skip rates by session position and shuffle mode.

    Positions are assigned over all plays, but only those matching `counted` are aggregated.
    """
    sessions = history.add_sessions(
        _filter_non_null_users(plays).withColumn("counted", counted)
    )
    return skip_rates(sessions.filter("counted"), "session_pos", "shuffle")


def skip_rate_by_familiarity(plays: DataFrame, counted: Column) -> DataFrame:
    """Compute skip rates by prior track and artist play counts, bucketed as 0, 1, 2, 4, 8, etc."""

    def log2_bucket(count_col: str) -> Column:
        return F.expr(
            f"IF({count_col} = 0, 0, shiftleft(1L, length(bin({count_col})) - 1))"
        )

    repeat_counts = history.add_repeat_counts(
        _filter_non_null_users(plays).withColumn("counted", counted)
    )
    return skip_rates(
        repeat_counts.filter(
            f"counted AND {TRACK} IS NOT NULL AND {ARTIST} IS NOT NULL"
        ),
        log2_bucket("user_track_count").alias("track_band"),
        log2_bucket("user_artist_count").alias("artist_band"),
    )


def skip_rate_by_previous_play(plays: DataFrame, counted: Column) -> DataFrame:
    """Compute skip rates by the session's previous outcome and whether the artist is the same."""
    flagged_plays = _filter_non_null_users(plays).withColumn("counted", counted)
    return skip_rates(
        history.add_previous_play(flagged_plays, OUTCOME, ARTIST).filter("counted"),
        F.expr(f"previous.{OUTCOME} AS previous_reason"),
        F.expr(f"(previous.{ARTIST} = {ARTIST}) IS TRUE AS same_artist"),
    )


def labeled_gaps(plays: DataFrame) -> DataFrame:
    """Return labeled plays with their `target` and gap. Gaps also account for unlabeled plays."""
    return (
        history.add_gaps(plays)
        .filter(labels.is_labeled())
        .withColumn("target", labels.target())
    )


def gap_roc_curve(plays: DataFrame) -> DataFrame:
    """Compute the ROC curve and precision for predicting a skip from a short gap."""
    return threshold_curve(labeled_gaps(plays), "gap_micros", "target")
