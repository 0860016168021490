"""Replay a stored table through a streaming job to backfill its tables or test the job."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.storage import files
from earshot.storage.workspace import stage

DEFAULT_NUM_DELIVERIES = 3


def filter_undelivered(df: DataFrame, key_col: str, output_dir: str) -> DataFrame:
    """Return the rows whose `key_col` value no previous backfill has delivered to `output_dir`.

    This includes the remainder of an interrupted run and any rows added to the table since.
    """
    spark = df.sparkSession
    if not (delivery_paths := _list_completed_deliveries(spark, output_dir)):
        return df
    delivered_keys_df = spark.read.parquet(*delivery_paths).select(key_col).distinct()
    return stage(df.join(delivered_keys_df, key_col, "left_anti").select(df.columns))


def split_by_range(
    df: DataFrame, column: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into equal-width ranges of a non-null ID or timestamp column.

    The range predicates are pushed down, so a table roughly sorted by `column` is read about once.
    """
    range_col = F.col(column)
    min_value, max_value = df.agg(
        F.min(range_col).cast("double"), F.max(range_col).cast("double")
    ).first()
    if min_value == max_value:
        return [df]
    bounds = [
        min_value + (max_value - min_value) * i / num_deliveries
        for i in range(1, num_deliveries)
    ]
    bound_predicates = [
        range_col >= F.lit(bound).cast(df.schema[column].dataType) for bound in bounds
    ]
    ranges = pairwise([F.lit(True), *bound_predicates, F.lit(False)])
    return [df.filter(start & ~end) for start, end in ranges]


def split_by_file(
    df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows by a hash of `file_name`, keeping each file together but not preserving order."""
    bucket = F.pmod(F.xxhash64("file_name"), num_deliveries)
    return [df.filter(bucket == delivery_id) for delivery_id in range(num_deliveries)]


def backfill(
    deliveries: Sequence[DataFrame],
    start_query: Callable[[DataFrame, str], StreamingQuery],
    output_dir: str,
) -> None:
    """Write each delivery to the job's inbox directory, running the job to completion after each.

    `start_query(stream_df, output_dir)` starts the job. Numbering continues after the completed
    deliveries in the inbox. A partially written delivery has never been read and is overwritten.
    """
    spark = deliveries[0].sparkSession
    for delivery_id, delivery_df in enumerate(
        deliveries, start=len(_list_completed_deliveries(spark, output_dir))
    ):
        delivery_df.write.parquet(
            f"{output_dir}/inbox/delivery-{delivery_id}", mode="overwrite"
        )
        stream_df = spark.readStream.schema(delivery_df.schema).parquet(
            f"{output_dir}/inbox/*"
        )
        start_query(stream_df, output_dir).awaitTermination()


def _list_completed_deliveries(spark: SparkSession, output_dir: str) -> list[str]:
    success_markers = files.glob_paths(spark, f"{output_dir}/inbox/delivery-*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in success_markers]
