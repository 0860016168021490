"""Select rows by rank without a global sort."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from earshot.storage.workspace import stage, staging_scope

# Each pass of `nth_lowest` counts rows in about 2 ** 12 buckets, until few enough remain to sort.
_RANGE_BITS = 12
_SMALL_ROW_COUNT = 1_000


def top_k_by_score(
    rows: DataFrame, score_col: str, tie_break_col: str, k: int
) -> DataFrame:
    """Return the `k` highest-scoring rows with a 1-based `rank` column.

    Ties are broken by ascending `tie_break_col`. Each task keeps only its local top `k` rows.
    """
    top_k_df = rows.orderBy(F.desc(score_col), tie_break_col).limit(k)
    entry = F.struct(
        -F.col(score_col), tie_break_col, F.struct(*rows.columns).alias("row")
    )
    entries_df = top_k_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    indexed_df = entries_df.select(F.posexplode("entries").alias("index", "entry"))
    return indexed_df.selectExpr("entry.row.*", "index + 1 AS rank")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, count_as: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order` and adding the key's row count.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before
    the shuffle. It also works on streaming DataFrames.
    """
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    grouped_df = rows.groupBy(*keys).agg(
        F.min_by(non_key_struct, order).alias("_first"), F.count("*").alias(count_as)
    )
    return grouped_df.select(*keys, "_first.*", count_as)


def get_value_range(rows: DataFrame, column: str) -> Row:
    """Return the row count (`rows`), minimum (`low`) and maximum (`high`) of an integer column."""
    return rows.agg(*_range_aggregates(column)).first()


@staging_scope()
def nth_lowest(
    rows: DataFrame, order: Sequence[str], n: int, known: Row | None = None
) -> Row:
    """Return the `order` values of the n-th row (1-based) when sorted by those columns.

    The first `order` column must be a non-null integer with few duplicates. Each pass buckets
    the rows by range of that column and keeps the bucket containing the target row, until few
    rows remain. Pass the column's `get_value_range` result as `known` to skip the first pass.
    """
    column = order[0]
    bucket = known or get_value_range(rows, column)
    if not 1 <= n <= bucket.rows:
        raise ValueError(f"there is no row number {n} among {bucket.rows} rows")
    for pass_index in count():
        candidates_df = rows.filter(
            F.col(column).between(bucket.low, bucket.high)
        ).select(*order)
        if bucket.rows <= _SMALL_ROW_COUNT or bucket.low == bucket.high:
            return candidates_df.orderBy(*order).offset(n - 1).first()
        if pass_index == 1:
            # Stage the one remaining bucket so that later passes avoid a full table scan.
            rows = candidates_df = stage(candidates_df)
        shift = max(0, (bucket.high - bucket.low).bit_length() - _RANGE_BITS)
        buckets_df = candidates_df.groupBy(F.shiftright(column, shift)).agg(
            *_range_aggregates(column)
        )
        for bucket in sorted(buckets_df.collect(), key=lambda row: row.low):
            if n <= bucket.rows:
                break
            n -= bucket.rows


def _range_aggregates(column: str) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    ]
