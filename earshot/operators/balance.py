"""Detect skewed keys and distribute their rows across tasks by salting.

Work is measured in buckets. A bucket is a quarter of the rows that a shuffle partition would get
from evenly distributed data, so the bucket count depends on the cluster configuration rather than
the data size. Samples drawn here only affect partitioning; no result is computed from them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.storage.workspace import stage

# Below this many rows, the overhead of splitting outweighs the benefit.
MIN_BUCKET_ROWS_SETTING = "spark.earshot.minPieceRows"
DEFAULT_MIN_BUCKET_ROWS = 15_000

BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 50_000
SAMPLES_PER_BUCKET = 20

SALT = "_salt"
# Marks a pre-aggregated table. The value is the number of source rows that a row represents.
WEIGHT = "_weight"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive execution coalesces any."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small file scan so that expensive per-row work uses every core.

    A scan with more splits than cores is returned unchanged, so large tables are never shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )


@dataclass(frozen=True)
class BucketSample:
    """A uniform sample of a table, with the table's bucket count (`pieces`) and task count."""

    rows: DataFrame
    rows_per_piece: int
    pieces: int
    tasks: int


def sample_for_bucketing(df: DataFrame) -> BucketSample | None:
    """Sample about `SAMPLES_PER_BUCKET` rows per bucket, for at most `MAX_BUCKETS` buckets.

    Return None if the table is too small for any group to need splitting.
    """
    spark = df.sparkSession
    is_weighted = WEIGHT in df.columns
    total_rows = (
        df.agg(F.zeroifnull(F.sum(WEIGHT))).first()[0] if is_weighted else df.count()
    )
    min_bucket_rows = int(
        spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(DEFAULT_MIN_BUCKET_ROWS))
    )
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = min(BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS)
    bucket_rows = max(min_bucket_rows, math.ceil(total_rows / num_buckets))
    if total_rows <= 2 * bucket_rows:
        return None
    samples_per_bucket = min(SAMPLES_PER_BUCKET, bucket_rows)
    if is_weighted:
        num_copies = F.floor(
            F.col(WEIGHT) * samples_per_bucket / bucket_rows + F.rand(0)
        ).cast("int")
        sample_df = df.withColumn(
            WEIGHT, F.explode(F.array_repeat(F.lit(1), num_copies))
        )
    else:
        sample_df = df.sample(fraction=samples_per_bucket / bucket_rows, seed=0)
    num_tasks = min(num_partitions, math.ceil(total_rows / min_bucket_rows))
    return BucketSample(
        sample_df, samples_per_bucket, math.ceil(total_rows / bucket_rows), num_tasks
    )


@dataclass(frozen=True)
class Salting:
    """A salting plan that gives each value of `keys`, including null, one salt per bucket it fills.

    `hot` holds the hashes of the values with more than one salt; None means there are no hot keys.
    """

    keys: tuple[str, ...]
    hot: DataFrame | None

    @classmethod
    def plan(cls, df: DataFrame, key_sets: Sequence[Sequence[str]]) -> list["Salting"]:
        """Detect the hot keys of every key set from a single sample."""
        sample = sample_for_bucketing(df) if key_sets else None
        if sample is None:
            return [cls(tuple(keys), None) for keys in key_sets]
        key_hashes = F.posexplode(F.array(*[F.xxhash64(*keys) for keys in key_sets]))
        hot_keys_df = stage(
            sample.rows.select(key_hashes.alias("_set", "_hash"))
            .groupBy("_set", "_hash")
            .agg(F.expr(f"ceil(count(*) / {sample.rows_per_piece}) AS _salts"))
            .filter("_salts > 1")
        )
        return [
            cls(tuple(keys), hot_keys_df.filter(f"_set = {i}"))
            for i, keys in enumerate(key_sets)
        ]

    def one_salt_each(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add `SALT` by hashing the `spread_by` columns, which should uniquely identify a row."""
        return self._salted(
            df, F.pmod(F.xxhash64(*spread_by), F.expr("coalesce(_salts, 1)"))
        )

    def every_salt(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every `SALT` of its key."""
        return self._salted(df, F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return df.withColumn(SALT, F.lit(0))
        # Safe to broadcast: there are fewer hot keys than buckets, so at most MAX_BUCKETS.
        joined_df = df.join(
            F.broadcast(self.hot), F.xxhash64(*self.keys) == F.col("_hash"), "left"
        )
        return joined_df.withColumn(SALT, salt).drop(*self.hot.columns)


def repartition_with_salting(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by `keys`, splitting each hot key across several partitions."""
    (salting,) = Salting.plan(df, [keys])
    salted_df = salting.one_salt_each(df, spread_by)
    return salted_df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, SALT
    ).drop(SALT)
