"""Admission control that keeps concurrent fits within executor memory.

MLlib caches a copy of the training rows for each fit and scans it once per tree level. Copies that
do not fit in memory together evict each other to disk, and every level then has to deserialize
them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

FIT_BYTES_SETTING = "spark.earshot.fitBytes"
# If that setting is unset, fits get this fraction of the executors' storage and execution memory.
DEFAULT_FIT_MEMORY_FRACTION = 0.75

# Estimated cached size of a row: one bin per feature, plus its label, sample weight and errors.
_BYTES_PER_FEATURE = 4
_BYTES_PER_ROW = 200
# The same estimate for packed rows, which are held twice while a tree's output is added to them.
_PACKED_BYTES_PER_FEATURE = 2
_PACKED_BYTES_PER_ROW = 20

_active_reservations: list[int] = []
_fit_ended = Condition()


@contextmanager
def room_to_fit(
    spark: SparkSession, rows: int, inputs: int, is_packed: bool = False
) -> Iterator[None]:
    """Reserve memory for a fit, blocking until the budget allows it or no other fit is running."""
    unpacked_row_bytes = _BYTES_PER_ROW + _BYTES_PER_FEATURE * inputs
    packed_row_bytes = _PACKED_BYTES_PER_ROW + _PACKED_BYTES_PER_FEATURE * inputs
    required_bytes = rows * (packed_row_bytes if is_packed else unpacked_row_bytes)
    budget = _get_memory_budget(spark)
    with _fit_ended:
        _fit_ended.wait_for(
            lambda: not _active_reservations
            or sum(_active_reservations) + required_bytes <= budget
        )
        _active_reservations.append(required_bytes)
    try:
        yield
    finally:
        with _fit_ended:
            _active_reservations.remove(required_bytes)
            _fit_ended.notify_all()


def _get_memory_budget(spark: SparkSession) -> float:
    if configured_bytes := spark.conf.get(FIT_BYTES_SETTING, None):
        return int(configured_bytes)
    spark_context = spark._jsc.sc()
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark_context.getExecutorMemoryStatus()
    )
    executor_memory = {
        address: memory_status[address]._1() for address in memory_status
    }
    # The driver is listed too, but it caches rows only in local mode.
    driver_memory = executor_memory.pop(
        spark_context.env().blockManager().blockManagerId().hostPort(), 0
    )
    return DEFAULT_FIT_MEMORY_FRACTION * (
        sum(executor_memory.values()) or driver_memory
    )
