"""Shared corpus utilities: text expressions, document keys, filtering and deduplication."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from earshot.operators.lookup import Lookup, attach


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column_name, F.lit(""))


def valid_utf8_text(column_name: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8, which Spark allows and Python rejects."""
    return F.make_valid_utf8(text_or_empty(column_name))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def char_ngrams(text: Column, length: int) -> Column:
    """Extract all overlapping n-grams of `length` code points, in time linear in the text size."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def document_key() -> Column:
    """Build a key from the ID and text hash, identifying documents even with null or reused IDs.

    The key is a struct, so its fields compare null-safely. Rows with equal keys are duplicates.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def make_text_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a Python function of a single text value as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)


def packed(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    aliased_columns = [column.alias(name) for name, column in temp_columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by `packed` and add `new_columns`, replacing same-named ones."""
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as `kept`, deduplicated by document key.

    `keep_flags` must have a `key` and a `kept` value for every row of `docs`. The lookup table holds
    only dropped or duplicated keys, so the texts are not shuffled as long as it is small.
    """
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = Lookup.of(
        key_stats.where("NOT kept OR rows > 1").drop("rows"), "key"
    )
    flagged_df = attach(
        packed(docs, key=document_key()), dropped_or_duplicated, spread_by=["key"]
    )
    retained_df = flagged_df.where(F.isnull("kept"))
    if not dropped_or_duplicated.rows.where("kept").isEmpty():
        retained_df = retained_df.unionByName(
            flagged_df.where("kept").dropDuplicates(["key"])
        )
    return unpack_rows(retained_df)
