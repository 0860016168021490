"""Calendar field extraction and local time conversion.

Everything is computed from epoch seconds, so no result depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The largest epoch second whose nanoseconds fit 64 bits. Larger values are milliseconds or invalid.
MAX_EPOCH_SECONDS = 9_223_372_036

# UTC offset in whole hours by country, ignoring daylight saving. Other countries default to UTC.
COUNTRIES_BY_OFFSET = {
    -6: "CR MX",
    -5: "CO JM PA PE US",
    -4: "PY",
    -3: "AR BR CL UY",
    1: "AL AT BE CH CZ DE DK ES FR HR IT LU MT NL NO SK",
    2: "BG EE FI GR LT LV RO ZA",
    3: "RU",
    4: "GE",
    8: "SG TW",
    10: "AU",
}

# Inclusive range of local hours for each daypart. All other hours are night.
DAYPART_HOURS = {"morning": (6, 11), "noon": (12, 14), "afternoon": (15, 19)}
NIGHT = "night"
DAYPARTS = (*DAYPART_HOURS, NIGHT)

SATURDAY = 5


def _to_epoch_units(ts: Column | str, unit_seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / unit_seconds)


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(_to_epoch_units(ts, SECONDS_PER_HOUR), 24).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    return F.timestamp_seconds(_to_epoch_units(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(_to_epoch_units(ts, SECONDS_PER_DAY).cast("int"))


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(ts))


def to_local_time(ts: Column | str, country: Column | str) -> Column:
    """Shift `ts` by the country's UTC offset, so that reading it as UTC gives the local time."""
    map_entries = ", ".join(
        f"'{country_code}', {offset_hours}L"
        for offset_hours, country_codes in COUNTRIES_BY_OFFSET.items()
        for country_code in country_codes.split()
    )
    offset_hours = F.zeroifnull(
        F.try_element_at(F.expr(f"map({map_entries})"), country)
    )
    return F.timestamp_micros(
        F.unix_micros(ts) + offset_hours * (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    )


def time_of_day(hour: Column) -> Column:
    """Map a local hour to its daypart. A null hour maps to night."""
    cases = [
        F.when(hour.between(*bounds), daypart)
        for daypart, bounds in DAYPART_HOURS.items()
    ]
    return F.coalesce(*cases, F.lit(NIGHT))


def is_weekend(weekday: Column) -> Column:
    return F.when(weekday >= SATURDAY, 1).otherwise(0)


def is_plausible_epoch(seconds: Column) -> Column:
    return seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.when(is_plausible_epoch(seconds), F.timestamp_seconds(seconds))
