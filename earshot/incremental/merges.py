"""Upserts of new exports into the stored play log and catalogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.schemas import PLAY_SCHEMA, PLAY_COLUMNS, PLAY_ID
from earshot.session import run_concurrently
from earshot.sources.catalogs import CatalogKind, parse_bodies, parse_documents
from earshot.sources.sinks import write_table
from earshot.storage.tables import KeyedTable

# If upserts exceed this fraction of a table's rows, changes are classified in one full outer join.
MANY_MERGED = 0.25


def play_log(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = PLAY_COLUMNS,
    part: Column | None = None,
) -> KeyedTable:
    """Open the play log, keyed by play ID. A single-purpose log may store a subset of columns."""
    schema = StructType([PLAY_SCHEMA[name] for name in columns])
    return KeyedTable(spark, path, schema, [PLAY_ID], part=part)


def merge_export(log: KeyedTable, export: DataFrame) -> None:
    """Drop exact duplicates from the export and upsert it, replacing matched rows in full."""
    log.merge(export.select(*log.columns).distinct())


def get_catalog_table(
    spark: SparkSession, folder: str, kind: CatalogKind
) -> KeyedTable:
    """Open the document table for one catalog kind, keyed by file name."""
    return KeyedTable(
        spark, f"{folder}/{kind.name}_docs", kind.stored_schema, ["file_name"]
    )


def merge_fetch(
    catalog: KeyedTable, kind: CatalogKind, files: DataFrame, unusable_path: str
) -> None:
    """Upsert the valid fetched files of one kind.

    Files that are unreadable or have no `name` field, such as error responses, are written to
    `unusable_path` instead, so a failed fetch never overwrites a valid document.
    """
    valid_df = parse_documents(files, kind).filter("name IS NOT NULL")
    invalid_df = (
        parse_bodies(files.filter(kind.has_file()), "name string")
        .filter("name IS NULL")
        .selectExpr(
            "file_name", "IF(readable, 'nameless', 'unreadable') AS reason", "body"
        )
    )
    run_concurrently(
        files.sparkSession,
        [
            lambda: catalog.merge(valid_df),
            lambda: write_table(invalid_df, unusable_path),
        ],
    )


def read_upserted_rows(
    table: KeyedTable, since_version: int, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the rows upserted after `since_version`, with their change type in `change`.

    The type is `inserted` for a new key, `updated` if any of `compare_columns` differs, and `kept`
    otherwise.
    """
    before, after = table.changes_since(since_version)
    values_struct = f"struct({', '.join(compare_columns)})"
    previous_values = before.selectExpr(*table.keys, f"{values_struct} AS _before")
    return after.join(previous_values, list(table.keys), "left").selectExpr(
        *table.columns,
        f"""CASE WHEN _before IS NULL THEN 'inserted'
        WHEN _before <=> {values_struct} THEN 'kept' ELSE 'updated' END AS change""",
    )


def read_all_rows_with_change_type(
    table: KeyedTable, since_version: int, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the result of `read_upserted_rows` plus all other rows, marked as `kept`.

    Assumes that rows are never deleted from the table.
    """
    before, (_, upserts) = table.read(since_version), table.changes_since(since_version)
    has_null_key = " OR ".join(f"{key} IS NULL" for key in table.keys)
    upsert_count, null_key_count = upserts.selectExpr(
        "count(*)", f"count_if({has_null_key})"
    ).first()
    if not null_key_count and upsert_count > MANY_MERGED * before.count():
        return _apply_upserts(table, before, upserts, compare_columns)
    unchanged_df = table.unchanged_since(since_version).withColumn(
        "change", F.lit("kept")
    )
    return read_upserted_rows(table, since_version, compare_columns).unionByName(
        unchanged_df
    )


def _apply_upserts(
    table: KeyedTable,
    before: DataFrame,
    upserts: DataFrame,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Compute `read_all_rows_with_change_type` with a single shuffle of each input.

    Keys in `upserts` must not be null.
    """
    value_columns = [name for name in table.columns if name not in table.keys]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.keys, F.struct(*value_columns).alias(name))

    equality_checks = [
        f"_before.{name} <=> _merged.{name}"
        for name in compare_columns
        if name in value_columns
    ]
    joined_df = pack_values(before, "_before").join(
        pack_values(upserts, "_merged"), list(table.keys), "full"
    )
    latest_df = joined_df.selectExpr(
        *table.keys,
        "coalesce(_merged, _before) AS _latest",
        f"""CASE WHEN _before IS NULL THEN 'inserted'
        WHEN _merged IS NULL OR {" AND ".join(["true", *equality_checks])} THEN 'kept'
        ELSE 'updated' END AS change""",
    )
    return latest_df.select(*table.keys, "_latest.*", "change").select(
        *table.columns, "change"
    )
