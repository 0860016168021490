"""Exact deduplication against a persistent index of previously retained texts.

Texts are duplicates if they are identical after ASCII lowercasing. They are compared by SHA-256, so
only digests and ids are shuffled.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.corpus import (
    ascii_lower,
    document_key,
    filter_and_deduplicate,
    text_or_empty,
)
from earshot.operators.balance import get_shuffle_partitions
from earshot.operators.lookup import Lookup, attach
from earshot.storage.files import exists, hadoop_path, read_json, write_json
from earshot.storage.workspace import stage


class DigestIndex:
    """A Parquet table mapping each known `digest` to its canonical document key, `keeper`.

    The table is bucketed and sorted by digest. New data is repartitioned into the same buckets for
    a sort-merge join, so the index is never shuffled, regardless of its size. `buckets` is fixed
    when the index is created and defaults to the session's shuffle partition count. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, index_dir: str, buckets: int | None = None):
        self.spark = spark
        layout_path = f"{index_dir}/layout.json"
        if not exists(spark, layout_path):
            write_json(
                spark,
                layout_path,
                {"buckets": buckets or get_shuffle_partitions(spark)},
            )
        self.buckets = read_json(spark, layout_path)["buckets"]

        file_system, location = hadoop_path(spark, f"{index_dir}/digests")
        file_system.mkdirs(location)
        path = file_system.makeQualified(location).toString()
        self.table = (
            f"digests_{hashlib.sha256(path.encode()).hexdigest()[:32]}_{self.buckets}"
        )
        escaped = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
                (digest BINARY, keeper STRUCT<doc_id BIGINT, text_hash BIGINT>) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION '{escaped}'""")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def merge(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join `df` with the index on `digest`."""
        bucketed_df = df.repartition(self.buckets, "digest")
        return bucketed_df.join(self.read().hint("merge"), "digest", how)

    def add(self, entries_df: DataFrame) -> None:
        """Idempotently append entries not yet in the index. Expects one entry per digest."""
        self.merge(entries_df.select("digest", "keeper"), "left_anti").write.insertInto(
            self.table
        )

    def rebuilt(self, index_dir: str, buckets: int | None = None) -> "DigestIndex":
        """Return a compacted copy of the index in a new directory, with one sorted file per bucket.

        Every batch adds a file to each bucket. Rebuild when too many small files have accumulated,
        or when a bucket is too large for one task.
        """
        new_index = DigestIndex(self.spark, index_dir, buckets or self.buckets)
        new_index.add(self.read())
        return new_index


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch of documents to the index and flag whether each row is retained.

    Returns `doc_id`, `keep_id`, `group_size` (rows in this batch with the same text), `kept` and
    `text_sha256`. An already indexed text keeps its existing canonical document. Otherwise the
    largest id is retained, with null ids ranked lowest. Null text is treated as empty. Duplicate
    rows get the same result, so rerunning a batch is idempotent. Texts are never truncated, other
    columns are ignored, and empty input gives an empty result.
    """
    return _resolve_duplicates(docs, index).select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return one copy of each row that `find_exact_duplicates` retains, with its original columns."""
    return filter_and_deduplicate(docs, _resolve_duplicates(docs, index))


def _resolve_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    digest = F.unhex(F.sha2(ascii_lower(text_or_empty()), 256))
    digests_df = stage(docs.select(document_key().alias("key"), digest.alias("digest")))
    groups_df = stage(
        digests_df.groupBy("digest").agg(
            F.max("key").alias("best"), F.count("*").alias("group_size")
        )
    )
    index.add(groups_df.withColumnRenamed("best", "keeper"))
    # Most texts are new and unique. They are their own canonical document, so omit them from the lookup.
    duplicates_df = (
        index.merge(groups_df, "inner")
        .filter("group_size > 1 OR keeper != best")
        .drop("best")
    )
    return (
        attach(digests_df, Lookup.of(duplicates_df, "digest"), spread_by=["key"])
        .fillna({"group_size": 1})
        .withColumn("keeper", F.coalesce("keeper", "key"))
        .withColumn("kept", F.col("key") == F.col("keeper"))
    )
