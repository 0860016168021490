"""Deterministic, exact-size sampling without replacement.

Each row's key is hashed with the seed, and the rows with the lowest hashes are selected. The
sample is therefore independent of row order and partitioning, and the rows are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.selection import nth_lowest, get_value_range

_SAMPLE_HASH = "_ticket"


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample exactly `fraction` of the rows, rounding the row count half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return _sample_by_lowest_hash(df, key, seed, lambda total: round(fraction * total))


def sample_at_most(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or return all rows if there are fewer."""
    if size < 0:
        raise ValueError(f"size must not be negative, but is {size}")
    return _sample_by_lowest_hash(df, key, seed, lambda total: min(size, total))


def _sample_by_lowest_hash(
    df: DataFrame, key: str, seed: int, get_sample_size: Callable[[int], int]
) -> DataFrame:
    row_hash = F.xxhash64(F.lit(seed), key)
    hashes_df = df.select(row_hash.alias(_SAMPLE_HASH), key)
    hash_range = get_value_range(hashes_df, _SAMPLE_HASH)
    size = get_sample_size(hash_range.rows)
    if size == hash_range.rows:
        return df
    if size == 0:
        return df.filter(F.lit(False))
    max_hash, last_key = nth_lowest(hashes_df, [_SAMPLE_HASH, key], size, hash_range)
    return df.filter(
        (row_hash < max_hash) | ((row_hash == max_hash) & (F.col(key) <= last_key))
    )
