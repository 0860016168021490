"""Deterministically shuffle rows into equally sized shards, using only built-in Spark functions.

Rows are numbered from 0 in an order that depends only on their content. A keyed Feistel network
permutes the row numbers, and dividing the permuted position by the shard count gives the shard and
slot. A row's position can therefore be computed from its row number, the total row count and the
seed, without a lookup table.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from earshot.llm.corpus import packed, unpack_rows
from earshot.operators.balance import get_shuffle_partitions
from earshot.operators.ordered import with_row_number
from earshot.storage.workspace import stage, stage_with_metrics

_FEISTEL_ROUNDS = 8
# Use many hash ranges per partition so that random variation does not cause task skew.
_RANGES_PER_PARTITION = 128
_MAX_RANGE_BITS = 20
# Skew thresholds. Hashing fills the ranges evenly unless an id is heavily duplicated.
_UNEVEN_FACTOR, _UNEVEN_ROWS = 8, 100


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` that is contiguous from 0 within each shard.

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on
    input order, partitioning or the cluster. Every row gets a unique position regardless of its
    text, including duplicate rows and rows with a null id. All columns are preserved, except that
    an existing `shard` or `slot` is replaced. Empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    numbered, total_rows = _add_row_numbers(packed(df, ticket=F.xxhash64(id_column)))
    permuted = numbered.withColumn(
        "position", feistel_permute(F.col("number"), total_rows, seed)
    )
    return unpack_rows(
        permuted,
        shard=(F.col("position") % shards).cast("int"),
        slot=F.expr(f"position DIV {shards}"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names following slot order.

    Slots are contiguous, so equal ranges can be assigned to tasks arithmetically. A global sort
    would first scan all the texts to sample its range boundaries. Materialise `sharded_df` before
    calling this, as it is read twice.
    """
    num_shards, num_slots = (
        sharded_df.agg(F.max("shard") + 1, F.max("slot") + 1).fillna(1).first()
    )
    num_partitions = get_shuffle_partitions(sharded_df.sparkSession)
    partition_id = F.expr(
        f"int((bigint(shard) * {num_slots} + slot) DIV {math.ceil(num_shards * num_slots / num_partitions)})"
    )
    sorted_df = sharded_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def feistel_permute(index: Column, total: int, seed: int) -> Column:
    """Apply a pseudo-random permutation of [0, `total`) to `index` (Black and Rogaway 2002).

    The network's domain is the smallest perfect square of at least `total`. Out-of-range results
    are re-encrypted until they are in range (cycle walking), which takes at most as many steps as
    the domain has unused values.
    """
    radix = math.isqrt(max(total, 1) - 1) + 1
    max_walk_steps = radix * radix - total

    def apply_round(value: Column, round_key: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_key, right), radix)) % radix
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(_FEISTEL_ROUNDS))), value, apply_round)

    def cycle_walk(value: Column) -> Column:
        in_range_value = F.aggregate(
            F.array_repeat(value, max_walk_steps),
            value,
            lambda acc, _: F.when(acc < total, acc).otherwise(encrypt(acc)),
        )
        return F.when(value < total, value).otherwise(in_range_value)

    return F.transform(F.array(encrypt(index.cast("bigint"))), cycle_walk)[0]


def _add_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Add `number`, ordered by id hash (`ticket`) then content hash, and also return the row count.

    A first pass reads only the ids to count each hash range. The full rows are then shuffled once.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    range_bits = min(num_ranges.bit_length(), _MAX_RANGE_BITS)
    df = df.withColumn("range", F.shiftright("ticket", 64 - range_bits))
    # This window and the broadcast below handle one row per range: at most 2 ** _MAX_RANGE_BITS.
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets, metrics = stage_with_metrics(
        df.groupBy("range")
        .count()
        .withColumn("offset", F.sum("count").over(preceding_ranges)),
        total=F.zeroifnull(F.sum("count")),
        largest=F.zeroifnull(F.max("count")),
    )
    df = df.join(F.broadcast(offsets), "range").withColumn("content", _content_hash(df))

    order_cols = ["ticket", "content"]
    skew_threshold = _UNEVEN_FACTOR * metrics["total"] / 2**range_bits + _UNEVEN_ROWS
    rank_in_range = F.row_number().over(
        Window.partitionBy("range").orderBy(*order_cols)
    )
    ranked = df.filter(F.col("count") <= skew_threshold).withColumn(
        "rank", rank_in_range
    )
    if metrics["largest"] > skew_threshold:
        # Identical rows need a generated id as a tiebreaker. Materialise it so that it stays stable.
        skewed = df.filter(F.col("count") > skew_threshold)
        with_tiebreaker = stage(
            skewed.withColumn("stamp", F.monotonically_increasing_id())
        )
        skewed_ranked = with_row_number(
            with_tiebreaker, "rank", ["range"], [*order_cols, "stamp"]
        )
        ranked = ranked.unionByName(skewed_ranked.drop("stamp"))
    return (
        ranked.withColumn("number", F.zeroifnull("offset") + F.col("rank") - 1),
        metrics["total"],
    )


def _content_hash(df: DataFrame) -> Column:
    hash_inputs = []
    for field in df.schema["row"].dataType:
        value = F.col("row")[field.name]
        # Spark cannot hash maps and skips nulls, so cast complex types and include a null flag.
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [F.isnull(value), value if is_atomic else value.cast("string")]
    return F.xxhash64(*hash_inputs)
