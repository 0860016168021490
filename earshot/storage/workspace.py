"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A result that is read more than once is written as Parquet rather than cached. It then survives
the loss of any executor, later steps read only the columns they need, and the planner knows its
true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.storage.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode.

    Local mode falls back to a temporary directory that is deleted when the application exits.
    """
    spark_context = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if shared_dir is None:
        if spark_context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="earshot-")
        file_system, fs_path = hadoop_path(spark, shared_dir)
        file_system.deleteOnExit(fs_path)
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/earshot/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a new staging table and read it back.

    The table is deleted when the enclosing `staging_scope` exits or, if there is none, when the
    application exits.
    """
    spark = rows.sparkSession
    path = new_staging_path(spark, "staged")
    rows.write.parquet(path)
    file_system, fs_path = hadoop_path(spark, path)
    scope = _scope.get()
    if scope is None:
        file_system.deleteOnExit(fs_path)
    else:
        scope.callback(file_system.delete, fs_path, True)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect aggregate metrics over them in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    staged_df = stage(rows.observe(observation, *metric_exprs))
    return staged_df, observation.get


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables created by `stage` when the block or decorated function exits.

    Steps that write their output use this to keep staging tables from accumulating.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
