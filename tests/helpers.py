"""Helpers for building small test inputs and comparing results."""

import importlib.util
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.model.classifier import Settings
from earshot.model.search import SearchSpace
from earshot.operators.balance import MIN_BUCKET_ROWS_SETTING
from earshot.operators.lookup import BROADCAST_BYTES_SETTING
from earshot.schemas import PLAY_SCHEMA

STRESS_CONFIG = {
    MIN_BUCKET_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

FAST_FIT_SETTINGS = Settings(n_trees=10)
FAST_SEARCH_SPACE = SearchSpace(trials=3, n_trees=(5, 10))

SATURDAY_MIDNIGHT = datetime(2024, 1, 6, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 00:00 UTC on Saturday, 6 January 2024."""
    return SATURDAY_MIDNIGHT + timedelta(seconds=seconds)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def frame(
    spark: SparkSession, records: Iterable[dict], schema: StructType = PLAY_SCHEMA
) -> DataFrame:
    """Create a DataFrame from records, using the play schema by default. Missing fields are null."""
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for several columns. Keys must be unique."""
    records = collect_records(df.select(key, *columns))
    values = [tuple(row[name] for name in columns) for row in records]
    by_key = {
        row[key]: value if len(columns) > 1 else value[0]
        for row, value in zip(records, values)
    }
    assert len(by_key) == len(records), f"a value of {key} occurs twice"
    return by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df: DataFrame) -> int:
    """Return the number of files read by the plan's first scan after partition pruning."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().totalNumberOfFiles()


def fail_after(
    monkeypatch, target_class: type, method_name: str, when: Callable = lambda *_: True
) -> None:
    """Patch a method to raise after it completes, simulating a job crash at that point."""
    original_method = getattr(target_class, method_name)

    def call_then_raise(*args):
        result = original_method(*args)
        if when(*args):
            raise OSError("the power went off")
        return result

    monkeypatch.setattr(target_class, method_name, call_then_raise)


def find_reference_sql(query: Callable) -> str | None:
    """Return the SQL constant named after `query` from its sibling `_sql` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats with a tolerance."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _close(a, b)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def _sorted_rows(table: pa.Table) -> list[list]:
    def normalize_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    sort_key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    rows = [
        [normalize_timestamp(value) for value in row.values()]
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value, is_key in zip(row, sort_key_mask) if is_key]
        ),
    )


def _close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def pairwise_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float | None:
    """Compute the AUC by brute force over all positive-negative pairs."""
    scores, labels = np.array(list(scores_and_labels), dtype=float).reshape(-1, 2).T
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def largest_task_share(df: DataFrame, required_column: str) -> float:
    """Return the fraction of rows in the largest partition when `required_column` is computed."""
    partition_ids_df = df.select(F.spark_partition_id().alias("task"), required_column)
    rows_per_task = Counter(row["task"] for row in collect_records(partition_ids_df))
    return max(rows_per_task.values()) / rows_per_task.total()


def read_prediction_rows(predictions_dir: Path) -> list[tuple[int, float]]:
    """Read the prediction CSV rows in file order, asserting that every file has the header."""
    rows = []
    for path in sorted(predictions_dir.glob("part-*.csv")):
        header, *lines = path.read_text().splitlines()
        assert header == "obs_id,pred_proba"
        rows += [(int(line.split(",")[0]), float(line.split(",")[1])) for line in lines]
    return rows
