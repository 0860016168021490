"""Row-level play features: labels, local time and operating system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import clock, labels
from earshot.functions.devices import platform_os

DAYPART_COUNTS = tuple(f"count_{daypart}" for daypart in clock.DAYPARTS)


def add_labels(plays: DataFrame) -> DataFrame:
    """Add `target`, `skipped` and `is_test`."""
    return plays.withColumns(
        {
            "target": labels.target(),
            "skipped": labels.skipped(),
            "is_test": labels.is_test(),
        }
    )


def parse_offline_time(plays: DataFrame) -> DataFrame:
    """Convert `offline_timestamp` from raw epoch seconds to a timestamp."""
    parsed = clock.from_epoch_seconds(F.col("offline_timestamp"))
    return plays.withColumn("offline_timestamp", parsed)


def add_local_time(plays: DataFrame) -> DataFrame:
    """Add `local_ts` and the derived `hour`, `day_of_week`, `is_weekend` and `time_of_day`."""
    return (
        plays.withColumn("local_ts", clock.to_local_time("ts", "conn_country"))
        .withColumns(
            {
                "hour": clock.utc_hour("local_ts"),
                "day_of_week": clock.utc_weekday("local_ts"),
            }
        )
        .withColumns(
            {
                "is_weekend": clock.is_weekend(F.col("day_of_week")),
                "time_of_day": clock.time_of_day(F.col("hour")),
            }
        )
    )


def add_platform_os(plays: DataFrame) -> DataFrame:
    return plays.withColumn("platform_os", platform_os())


def add_context(plays: DataFrame) -> DataFrame:
    """Add the local time and operating system columns."""
    return add_platform_os(add_local_time(plays))


def daypart_indicator_exprs() -> dict[str, str]:
    """Map each `count_` column to its 0/1 SQL indicator expression. Requires `time_of_day`."""
    return {
        name: f"int(time_of_day = '{daypart}')"
        for name, daypart in zip(DAYPART_COUNTS, clock.DAYPARTS)
    }


def build_daypart_profile(plays: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each listener's plays per local daypart, and compute any `extra_aggs`."""
    counts = [
        F.expr(f"sum({indicator}) AS {name}")
        for name, indicator in daypart_indicator_exprs().items()
    ]
    listener_plays = add_local_time(plays.filter("username IS NOT NULL"))
    return listener_plays.groupBy("username").agg(*counts, *extra_aggs)


def count_plays_by_daypart(plays: DataFrame) -> DataFrame:
    """Return the daypart profile in long format: `plays` per listener and `time_of_day`."""
    counts = [
        F.col(name).alias(daypart)
        for name, daypart in zip(DAYPART_COUNTS, clock.DAYPARTS)
    ]
    return build_daypart_profile(plays).unpivot(
        "username", counts, "time_of_day", "plays"
    )
