"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "kept",
    "count",
    "rank",
    "size",
    "features",
    "lines",
    "_salt",
    "odd.name",
)

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu an el or is um ña öl".split()


def make_prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from (id, text) or (id, text, source) tuples."""
    return create_local_df(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def has_conflicting_columns_intact(df: DataFrame) -> bool:
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, keeping nulls and duplicates."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
