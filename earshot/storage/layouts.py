"""Partitioning schemes for a `KeyedTable`, so that updates read only the affected partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.clock import utc_date
from earshot.schemas import USER

# Existing tables depend on this bucket count.
LISTENER_BUCKETS = 32


def month_partition(ts: Column | str) -> Column:
    """Return the UTC month as a sortable yyyyMM integer, such as 202401, or 0 if `ts` is null."""
    day = utc_date(ts)
    return F.zeroifnull(100 * F.year(day) + F.month(day))


def listener_bucket() -> Column:
    return F.pmod(F.hash(USER), LISTENER_BUCKETS)
