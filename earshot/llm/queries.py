"""Queries that run the corpus operators on a directory of tables, using production settings.

The tables are `documents` (doc_id, text, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.corpus import text_or_empty
from earshot.llm.decontamination import flag_contaminated
from earshot.llm.exact_dedup import DigestIndex, find_exact_duplicates
from earshot.llm.extraction import extract_text
from earshot.llm.line_dedup import drop_boilerplate_lines, extract_visible_lines
from earshot.llm.mixing import plan_mix
from earshot.llm.quality import score_quality
from earshot.llm.settings import (
    MAX_HAMMING_DISTANCE,
    MIN_QUALITY,
    MIX_CONFIG,
    NUM_SHARDS,
    SHINGLE_WORDS,
    URL_RULES,
    is_held_out,
    read_table,
    assign_source_weights,
    fit_quality_model_from_tables,
)
from earshot.llm.sharding import assign_shards
from earshot.llm.simhash import find_near_duplicates
from earshot.llm.url_filter import fit_url_model, classify_urls
from earshot.llm.urls import url_host
from earshot.operators.balance import repartition_small_scan
from earshot.storage.workspace import new_staging_path, stage

# Per-record storage overhead in addition to the text: the id.
_RECORD_BYTES = 8


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_text(repartition_small_scan(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(_read_documents(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "distance")


def detect_exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Identify the document to keep for each text. Pass `index_dir` to deduplicate across runs."""
    index = DigestIndex(spark, index_dir or new_staging_path(spark, "digests"))
    return find_exact_duplicates(_read_documents(spark, data_dir), index)


def classify_page_urls(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked. `labelled` defaults to the `url_labels` table."""
    if labelled is None:
        labelled = read_table(spark, data_dir, "url_labels")
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), fit_url_model(labelled), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    weights = assign_source_weights(read_table(spark, data_dir, "documents"))
    return plan_mix(_read_documents(spark, data_dir), weights, MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def detect_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clustered = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir), fit_quality_model_from_tables(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def compute_shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its expected record size and checksum.

    Shards are balanced by row count. Changing the number of shards reassigns most rows, so
    `grown_shard` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + _RECORD_BYTES).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def strip_page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, without the boilerplate lines repeated across its host."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    texts = stage(
        pages.select(
            "page_id", "url", extract_visible_lines(F.col("html")).alias("text")
        )
    )
    return drop_boilerplate_lines(texts).select(
        "page_id", url_host().alias("host"), "text", "n_lines", "n_dropped"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
