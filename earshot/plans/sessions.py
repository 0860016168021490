"""Session and listening history queries. Histories always use both the train and test logs."""

from pyspark.sql import DataFrame, SparkSession

from earshot.reports import sessions
from earshot.sources.stored import read_all_plays


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: time span, play/skip/artist counts, first platform, end reason."""
    return sessions.summary(read_all_plays(spark, data_dir))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and sizes across inactivity gap thresholds."""
    return sessions.gap_sensitivity(read_all_plays(spark, data_dir))


def skip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive skips within a session."""
    return sessions.skip_streaks(read_all_plays(spark, data_dir))


def skip_rate_by_session_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate of training plays by session position and shuffle mode."""
    plays = read_all_plays(spark, data_dir)
    return sessions.skip_rate_by_position(plays, counted=plays.source == "train")


def skip_rate_by_familiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate of training plays by the listener's prior track and artist plays."""
    plays = read_all_plays(spark, data_dir)
    return sessions.skip_rate_by_familiarity(plays, counted=plays.source == "train")


def skip_rate_by_previous_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate of training plays by previous end reason and same-artist flag."""
    plays = read_all_plays(spark, data_dir)
    return sessions.skip_rate_by_previous_play(plays, counted=plays.source == "train")


def gap_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve for predicting a skip from a short gap since the previous play."""
    return sessions.gap_roc_curve(read_all_plays(spark, data_dir))
