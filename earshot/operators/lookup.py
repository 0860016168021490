"""Many-to-one left joins that broadcast lookups measured to be small and otherwise salt hot keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from earshot.operators.balance import SALT, Salting
from earshot.operators.reshape import quoted
from earshot.storage.workspace import stage, stage_with_metrics

BROADCAST_BYTES_SETTING = "spark.earshot.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 96 * 1024 * 1024
SMALL_BROADCAST_FRACTION = 1 / 32

_broadcast_fraction: ContextVar[float] = ContextVar("broadcast_share", default=1)


@contextmanager
def small_broadcasts() -> Iterator[None]:
    """Lower the broadcast threshold within a `with` block or a decorated function.

    Intended for recurring work such as streaming micro-batches. Each query rebuilds its broadcasts,
    so an entire catalog would otherwise pass through the driver for every batch.
    """
    token = _broadcast_fraction.set(SMALL_BROADCAST_FRACTION)
    try:
        yield
    finally:
        _broadcast_fraction.reset(token)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in a hash table, regardless of its size on disk."""

    def field_sizes(column: str, data_type: DataType) -> Iterator[int | Column]:
        yield 8
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from field_sizes(f"{column}.{quoted(field.name)}", field.dataType)
        elif isinstance(data_type, StringType | BinaryType):
            yield F.zeroifnull(F.octet_length(column))
        elif not isinstance(data_type, AtomicType):
            yield 4 * F.zeroifnull(F.octet_length(F.col(column).cast("string"))).cast(
                "bigint"
            )

    sizes = [
        size
        for field in df.schema
        for size in field_sizes(quoted(field.name), field.dataType)
    ]
    fixed_size = F.lit(16 + sum(size for size in sizes if isinstance(size, int))).cast(
        "bigint"
    )
    return sum((size for size in sizes if not isinstance(size, int)), fixed_size)


@dataclass(frozen=True)
class Lookup:
    """A materialized table with at most one row per key, and an upper estimate of its size in bytes."""

    rows: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Lookup":
        """Materialize `df` and estimate its size in the same pass."""
        staged_df, metrics = stage_with_metrics(df, size=F.sum(estimate_row_bytes(df)))
        return cls(staged_df, keys, metrics["size"] or 0)

    def fits_broadcast(self) -> bool:
        conf = self.rows.sparkSession.conf
        threshold = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
        return self.size <= threshold * _broadcast_fraction.get()


def attach(
    facts: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join each lookup to `facts`. Added columns are null where the key is null or unmatched.

    Lookups within the threshold are broadcast. Larger ones use a shuffle join in which hot keys,
    including null, are salted by hashing the `spread_by` columns, which should uniquely identify a
    fact row. Large lookups with the same join keys share one shuffle of the facts.
    Hot keys are detected by sampling `facts`, or a `source` that has the same keys and is cheaper
    to read, such as a pre-aggregated table with a `balance.WEIGHT` column.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast()]
    key_sets = list(dict.fromkeys(lookup.keys for lookup in large_lookups))
    joined_df = facts
    for salting in Salting.plan(facts if source is None else source, key_sets):
        joined_df = salting.one_salt_each(joined_df, spread_by)
        for lookup in large_lookups:
            if lookup.keys == salting.keys:
                joined_df = joined_df.join(
                    salting.every_salt(lookup.rows), [*lookup.keys, SALT], "left"
                )
        joined_df = joined_df.drop(SALT)
    for lookup in lookups:
        if lookup.fits_broadcast():
            joined_df = joined_df.join(
                F.broadcast(lookup.rows), list(lookup.keys), "left"
            )
    return joined_df


def attach_related(
    facts: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Like `attach`, for lookups with correlated join keys, such as a title, artist and album.

    Such keys have far fewer distinct combinations than there are fact rows. Large lookups are joined
    to these combinations first, so the facts are shuffled once instead of once per key. If given,
    `source` must contain every key combination in `facts`.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast()]
    if len({lookup.keys for lookup in large_lookups}) < 2:
        return attach(facts, *lookups, spread_by=spread_by, source=source)
    join_keys = list(
        dict.fromkeys(key for lookup in large_lookups for key in lookup.keys)
    )
    source = facts if source is None else source

    def with_composite_key(df: DataFrame) -> DataFrame:
        # Struct fields are compared null-safely, so a row with some null keys still matches.
        return df.withColumn("_keys", F.struct(*join_keys))

    combinations_df = attach(
        stage(source.select(*join_keys).distinct()), *large_lookups, spread_by=join_keys
    )
    combined_lookup = Lookup.of(
        with_composite_key(combinations_df).drop(*join_keys), "_keys"
    )
    small_lookups = [lookup for lookup in lookups if lookup.fits_broadcast()]
    joined_df = attach(
        with_composite_key(facts),
        combined_lookup,
        *small_lookups,
        spread_by=spread_by,
        source=with_composite_key(source),
    )
    return joined_df.drop("_keys")


def skew_safe_semi_join(
    facts: DataFrame, keys_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Semi-join `facts` to `keys_df` on all columns of `keys_df`, salting hot keys if needed."""
    key_lookup = Lookup.of(
        keys_df.distinct().withColumn("_wanted", F.lit(True)), *keys_df.columns
    )
    if key_lookup.fits_broadcast():
        return facts.join(
            F.broadcast(key_lookup.rows), keys_df.columns, "left_semi"
        ).select(facts.columns)
    return (
        attach(facts, key_lookup, spread_by=spread_by)
        .filter("_wanted")
        .select(*facts.columns)
    )


def exclude_existing_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `new_df` whose unique `key` is not in `existing_df`.

    Stage `new_df` first, as it is read twice. A plain anti-join shuffles every existing key.
    Semi-joining from the existing side first lets Spark broadcast the new keys when there are few.
    """
    return new_df.join(
        existing_df.select(key).join(new_df, key, "left_semi"), key, "left_anti"
    )
