"""Readers for the tables stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.operators.reshape import union_all

SCHEMAS: dict[str, StructType] = {
    "train_plays": schemas.PLAY_SCHEMA,
    "test_plays": schemas.UNLABELED_PLAY_SCHEMA,
    "play_feed": schemas.FEED_PLAY_SCHEMA,
    "log_lines": schemas.LOG_LINE_SCHEMA,
    "catalog_files": schemas.CATALOG_FILE_SCHEMA,
}
TABLES = (*SCHEMAS, "track_docs", "episode_docs")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Raise if any is missing."""
    schemas.require_columns(df, schema.names, table_name)
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the flat tables in `SCHEMAS`. Use `sources.catalogs` for the nested tables."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name
    )


def union_logs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test logs, adding a `source` column. Test plays have a null outcome."""
    return union_all(
        [
            train.withColumn("source", F.lit("train")),
            test.withColumn("source", F.lit("test")),
        ]
    )


def read_training_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_plays")


def read_all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the training and test logs."""
    test = read_table(spark, data_dir, "test_plays")
    return union_logs(read_training_plays(spark, data_dir), test)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play feed (the later export) as delivered. Rows with the same ID are duplicates."""
    return read_table(spark, data_dir, "play_feed")
