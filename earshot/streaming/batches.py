"""Write a stream to a table with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.schemas import PLAY_ID
from earshot.storage.tables import AppendTable, KeyedTable
from earshot.storage.workspace import staging_scope

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_plays(feed: DataFrame) -> DataFrame:
    """Deduplicate plays by ID without a watermark. The state store retains one ID per play.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. To keep a retry
    storm from overloading that task, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[PLAY_ID].to_numpy(), return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([PLAY_ID])


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: AppendTable | KeyedTable,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, batch_id)` on new or updated rows.

    `write_batch` must use the batch ID as the version of everything it writes, and must write
    `table` last. This makes a micro-batch idempotent when Spark retries it after a failure.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() >= batch_id:
            # Already committed, but Spark only saves the streaming state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with staging_scope():
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _default_state_store_config(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{table.path}/checkpoint")


@contextmanager
def _default_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on startup.

    State never expires in these jobs, so it is kept on disk in RocksDB with changelog checkpointing.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
