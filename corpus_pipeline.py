"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of stored tables, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. Null text is treated as empty, text is never truncated, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from earshot.llm import settings
from earshot.llm.decontamination import decontaminate
from earshot.llm.mixing import mix_documents
from earshot.llm.quality import filter_by_quality
from earshot.llm.sharding import assign_shards, write_shards
from earshot.llm.simhash import drop_near_duplicates
from earshot.operators.balance import repartition_small_scan
from earshot.session import build_session
from earshot.storage.workspace import new_staging_path, staging_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all if there are no training labels."""
    return filter_by_quality(
        docs,
        settings.fit_quality_model_from_tables(spark, sf_dir),
        settings.MIN_QUALITY,
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group: the smallest id, even if that row is duplicated."""
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item."""
    return decontaminate(docs, settings.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Drop documents with no words."""
    return mix_documents(
        docs, settings.assign_source_weights(docs), settings.MIX_CONFIG
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot`. Duplicate rows are assigned distinct positions."""
    return assign_shards(docs, settings.NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the stored documents.

    Each stage's output is written as Parquet under `work_dir` and read back. `work_dir` defaults
    to a new shared staging directory.
    """
    work_dir = work_dir or new_staging_path(spark, "corpus")
    docs = repartition_small_scan(settings.read_table(spark, sf_dir, "documents"))
    for name, stage_fn in STAGES:
        with staging_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument("--data", required=True, help="folder of stored tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the stages and the shards"
    )
    options = parser.parse_args()
    sharded_df = run(build_session(), options.data, f"{options.output}/stages")
    write_shards(sharded_df, f"{options.output}/shards")


if __name__ == "__main__":
    main()
