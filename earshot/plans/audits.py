"""Data quality audits of the raw files, the stored logs and the play-to-catalog joins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.features.context import parse_offline_time
from earshot.operators.reshape import union_all
from earshot.reports import quality, titles
from earshot.session import run_concurrently
from earshot.sources import catalogs, play_logs
from earshot.sources.catalogs import (
    CATALOG_KINDS,
    TRACKS,
    read_stored_catalogs,
    read_stored_documents,
)
from earshot.sources.stored import (
    TABLES,
    read_all_plays,
    read_table,
    read_training_plays,
    table_path,
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each stored table, as a basic completeness check."""

    def get_table_size(name: str) -> DataFrame:
        table_df = spark.read.parquet(table_path(data_dir, name))
        n_columns_expr = f"{len(table_df.columns)} AS n_columns"
        return table_df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS n_rows", n_columns_expr
        )

    return union_all(
        run_concurrently(spark, [partial(get_table_size, name) for name in TABLES])
    )


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw log file's size and any missing or extra columns in its header."""
    return play_logs.audit_files(read_table(spark, data_dir, "log_lines"))


def catalog_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of each fetched catalog file, so failed fetches can be retried."""
    return catalogs.audit_files(read_table(spark, data_dir, "catalog_files"))


def catalog_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field occurs in the fetched documents, including undeclared fields."""
    return catalogs.field_coverage(read_table(spark, data_dir, "catalog_files"))


def validate_play_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored log's violations of the validation rules that the features rely on."""

    def validate_log(source: str) -> DataFrame:
        violations_df = quality.count_rule_violations(
            read_table(spark, data_dir, f"{source}_plays")
        )
        return violations_df.select(F.lit(source).alias("source"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(validate_log, "train"), partial(validate_log, "test")]
        )
    )


def enriched_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column after joining the plays to both catalogs."""
    plays_df = parse_offline_time(read_all_plays(spark, data_dir))
    return quality.enriched_null_counts(
        plays_df, *read_stored_catalogs(spark, data_dir)
    )


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document that plays join to for each title, with the title's document count."""
    return titles.title_lookup(*_read_documents(spark, data_dir))


def missing_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played titles with no matching catalog document, to decide what to fetch next."""
    return titles.find_missing_titles(
        read_all_plays(spark, data_dir), *_read_documents(spark, data_dir)
    )


def title_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays joined to the wrong document for each title shared by multiple tracks."""
    tracks_df = read_stored_documents(spark, data_dir, TRACKS)
    return titles.find_ambiguous_titles(read_all_plays(spark, data_dir), tracks_df)


def recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group releases of the same song and compute each group's play count and skip rate."""
    tracks_df = read_stored_documents(spark, data_dir, TRACKS)
    return titles.recording_groups(read_training_plays(spark, data_dir), tracks_df)


def _read_documents(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_stored_documents(spark, data_dir, kind) for kind in CATALOG_KINDS]
