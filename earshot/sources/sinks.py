"""Writers for job outputs. Each overwrites existing output and returns the written data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.ordered import with_presorted_row_number
from earshot.schemas import PLAY_ID, USER
from earshot.storage.workspace import stage, staging_scope

PREDICTION_SCHEMA = f"{PLAY_ID} bigint, pred_proba double"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def write_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@staging_scope()
def write_predictions(scored: DataFrame, path: str) -> DataFrame:
    """Write `obs_id,pred_proba` as CSV files with headers, in id order from file to file."""
    # Stage first, because a global sort reads its input twice and scoring is expensive.
    predictions = stage(scored.select(PLAY_ID, "pred_proba"))
    predictions.orderBy(PLAY_ID).write.csv(path, mode="overwrite", header=True)
    return scored.sparkSession.read.csv(path, schema=PREDICTION_SCHEMA, header=True)


def write_history(plays: DataFrame, path: str) -> DataFrame:
    """Write plays sorted by user, timestamp and ID (nulls last), and return them with `position`.

    The files store an increasing `sort_key`, so positions can be derived without a second shuffle.
    """
    sorted_plays = plays.orderBy(
        F.asc_nulls_last(USER), F.asc_nulls_last("ts"), PLAY_ID
    )
    history = write_table(
        sorted_plays.withColumn("sort_key", F.monotonically_increasing_id()), path
    )
    with_block_ids = history.withColumn("block", F.shiftright("sort_key", _ROW_BITS))
    return with_presorted_row_number(
        with_block_ids, "position", [], "block", "sort_key"
    ).drop("block")
