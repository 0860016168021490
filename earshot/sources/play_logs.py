"""Parsing and validation of raw tab-separated play logs.

Each file has a header line with its own column order, so Spark's CSV reader, which matches
columns by position, cannot be used. Instead, lines are parsed in their input partitions and
joined to a small lookup table of headers. No file has to fit in a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import parsing
from earshot.operators.balance import repartition_small_scan
from earshot.operators.lookup import Lookup, attach
from earshot.operators.ordered import with_presorted_row_number
from earshot.operators.reshape import evaluate_once
from earshot.schemas import (
    FLAGS,
    LOG_LINE_SCHEMA,
    OUTCOME,
    PLAY_COLUMNS,
    PLAY_ID,
    REQUIRED_PLAY_COLUMNS,
)
from earshot.session import run_concurrently
from earshot.sources.folders import file_name
from earshot.sources.sinks import write_table
from earshot.sources.stored import conform_to_schema
from earshot.storage.workspace import stage, staging_scope

TRAINING_FILE_PREFIX = "train_data"

# Strings that are parsed as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LINE_KEY = ("file_name", "line_no")
_PARSERS = {
    PLAY_ID: parsing.parse_integer,
    "offline_timestamp": parsing.parse_epoch_seconds,
    **dict.fromkeys(FLAGS, parsing.parse_flag),
}

# Rejection reasons in evaluation order, as SQL conditions on the output of `_parse_lines`.
_REJECTION_RULES = {
    "missing_column": "NOT header_complete",
    "field_count": "n_fields != n_columns",
    "bad_id": f"{PLAY_ID} IS NULL",
    "bad_ts": "ts IS NULL AND raw_ts IS NOT NULL",
    "bad_flag": " OR ".join(
        f"({flag} IS NULL AND raw_{flag} IS NOT NULL)" for flag in FLAGS
    ),
}


@dataclass(frozen=True)
class LogFormat:
    """Parsing options for an exporter's log format.

    `renames` maps its header names to play columns. `missing_flag`, if set, is the default for
    null flags. `time_patterns` lists timestamp formats accepted in addition to ISO 8601, such as
    `dd/MM/yyyy HH:mm`. A header must include `required_columns`; other missing columns are null.
    """

    null_tokens: tuple[str, ...] = NULL_MARKERS
    renames: Mapping[str, str] = field(default_factory=dict)
    missing_flag: bool | None = None
    time_patterns: tuple[str, ...] = ()
    required_columns: tuple[str, ...] = REQUIRED_PLAY_COLUMNS

    def fill_flags(self, plays: DataFrame) -> DataFrame:
        return (
            plays
            if self.missing_flag is None
            else plays.fillna(self.missing_flag, list(FLAGS))
        )


STANDARD_FORMAT = LogFormat()


@dataclass(frozen=True)
class ValidatedLog:
    """Valid plays and rejected lines. Every non-empty data line is in exactly one of the two."""

    plays: DataFrame
    rejected: DataFrame


def is_training_file() -> Column:
    return F.col("file_name").startswith(TRAINING_FILE_PREFIX)


def read_log_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read `file_name`, `line_no` and `line` from a DataFrame with those columns or a directory."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, LOG_LINE_SCHEMA, "the table of log lines")
    return add_line_numbers(with_file_metadata(spark.read.text(str(source))))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each `line` of a text scan or stream with its `file_name`, `file_path` and `block`."""
    block = F.col("_metadata.file_block_start").alias("block")
    return text_df.select(
        file_name(), "_metadata.file_path", block, F.col("value").alias("line")
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to the output of `with_file_metadata`, which must be in read order.

    Downstream code identifies files by name only, so duplicate file names raise a `ValueError`.
    """
    sequenced = stage(lines.withColumn("sequence", F.monotonically_increasing_id()))
    path_counts = sequenced.groupBy("file_name").agg(
        F.count_distinct("file_path").alias("paths")
    )
    if duplicate := path_counts.filter("paths > 1").first():
        raise ValueError(
            f"{duplicate.paths} log files have the name {duplicate.file_name}"
        )
    numbered = with_presorted_row_number(
        sequenced, "line_no", ["file_name"], "block", "sequence"
    )
    return numbered.select(*LOG_LINE_SCHEMA.names)


def validate_lines(
    lines: DataFrame,
    log_format: LogFormat = STANDARD_FORMAT,
    ids_per_file: bool = False,
) -> ValidatedLog:
    """Split the lines into typed plays and rejected lines with a `reason`.

    Valid lines are deduplicated by ID: the first by file name and line number is kept and the rest
    are rejected as `duplicate_id`. With `ids_per_file`, IDs are compared only within a file.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _REJECTION_RULES.items()
    )
    validated = stage(
        _parse_lines(lines, log_format).selectExpr(
            *PLAY_COLUMNS,
            *LINE_KEY,
            f"CASE {when_clauses} END AS reason",
            "IF(reason IS NULL, NULL, line) AS line",
        )
    )
    dedup_keys = ["file_name", PLAY_ID] if ids_per_file else [PLAY_ID]
    duplicate_ids = (
        validated.filter("reason IS NULL")
        .groupBy(*dedup_keys)
        .agg(
            F.expr("min(struct(file_name, line_no)) AS first_line"),
            F.count("*").alias("lines"),
        )
        .filter("lines > 1")
    )
    duplicate_reason = (
        "IF(struct(file_name, line_no) > first_line, 'duplicate_id', NULL)"
    )
    flagged = attach(
        validated, Lookup.of(duplicate_ids, *dedup_keys), spread_by=LINE_KEY
    ).withColumn("reason", F.expr(f"coalesce(reason, {duplicate_reason})"))
    valid_plays = flagged.filter("reason IS NULL").select(*PLAY_COLUMNS, *LINE_KEY)
    invalid_lines = validated.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line"
    )
    # Valid lines were staged without their raw text, so join back to recover it for duplicates.
    duplicates = flagged.filter("reason = 'duplicate_id'").select(*LINE_KEY, "reason")
    return ValidatedLog(
        plays=log_format.fill_flags(valid_plays),
        rejected=invalid_lines.unionByName(
            duplicates.join(lines.select(*LOG_LINE_SCHEMA.names), list(LINE_KEY))
        ),
    )


@staging_scope()
def load_logs(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    log_format: LogFormat = STANDARD_FORMAT,
) -> ValidatedLog:
    """Validate the logs and overwrite the `plays` and `rejected_lines` tables in `output_dir`."""
    validated = validate_lines(read_log_lines(spark, source), log_format)
    writes = (
        lambda: write_table(validated.plays, f"{output_dir}/plays"),
        lambda: write_table(validated.rejected, f"{output_dir}/rejected_lines"),
    )
    return ValidatedLog(*run_concurrently(spark, writes))


def parse_plays_leniently(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse every line that has the expected number of fields and a valid ID into a play.

    Missing columns and unparseable values are null, and duplicates are kept.
    """
    is_parseable = (
        f"NOT ({_REJECTION_RULES['field_count']} OR {_REJECTION_RULES['bad_id']})"
    )
    plays = _parse_lines(lines, log_format).filter(is_parseable).select(*PLAY_COLUMNS)
    return log_format.fill_flags(plays)


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's column and row counts, and how its header differs from the schema."""
    header_names = F.split("header", "\t")

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    line_counts = lines.groupBy("file_name").agg(
        F.expr("count_if(line != '') AS filled_lines")
    )
    return line_counts.join(_read_headers(lines), "file_name").select(
        "file_name",
        F.size(header_names).cast("bigint").alias("n_columns"),
        F.expr("filled_lines - int(header != '') AS n_rows"),
        F.array_contains(header_names, OUTCOME).alias("has_outcome"),
        format_difference(F.lit(list(REQUIRED_PLAY_COLUMNS)), header_names).alias(
            "missing_columns"
        ),
        format_difference(header_names, F.lit(list(PLAY_COLUMNS))).alias(
            "extra_columns"
        ),
    )


def filter_header_lines(lines: DataFrame) -> DataFrame:
    """Keep only the first line of each file."""
    return _read_headers(lines).toDF(*LOG_LINE_SCHEMA.names)


def _read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, pre-filtering on line number to minimize the text read."""
    min_line_numbers = lines.groupBy("file_name").agg(F.min("line_no").alias("start"))
    return (
        lines.filter(F.col("line_no") <= min_line_numbers.agg(F.max("start")).scalar())
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("header"),
        )
    )


def _build_column_index_lookup(lines: DataFrame, log_format: LogFormat) -> Lookup:
    """Build a per-file lookup of each play column's field index, or -1 if the column is missing."""

    def apply_renames(name: Column) -> Column:
        renamed = [
            F.when(name == source_name, target_name)
            for source_name, target_name in log_format.renames.items()
        ]
        return F.coalesce(*renamed, name)

    headers = _read_headers(lines).withColumn(
        "names", F.transform(parsing.split_fields(F.col("header")), apply_renames)
    )
    indexes = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in PLAY_COLUMNS
    )
    required_checks = [
        f"array_contains(names, '{name}')" for name in log_format.required_columns
    ]
    layouts = headers.selectExpr(
        "file_name",
        "header_no",
        "size(names) AS n_columns",
        f"array({indexes}) AS indexes",
        f"{' AND '.join(['true', *required_checks])} AS header_complete",
    )
    return Lookup.of(layouts, "file_name")


def _parse_lines(lines: DataFrame, log_format: LogFormat) -> DataFrame:
    """Parse non-empty data lines into typed play columns and their `raw_` string values."""
    indexed_lines = attach(
        repartition_small_scan(lines),
        _build_column_index_lookup(lines, log_format),
        spread_by=LINE_KEY,
    )
    null_tokens = [F.lit(token) for token in log_format.null_tokens]

    def get_field_or_null(index: Column) -> Column:
        value = F.get("fields", index)
        return F.when(~value.isin(null_tokens), value)

    # A single loop over all columns keeps the generated code small enough for the JVM to compile.
    split_lines = (
        indexed_lines.filter("line != '' AND line_no > header_no")
        .withColumn("fields", evaluate_once(parsing.split_fields(F.col("line"))))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("texts", evaluate_once(F.transform("indexes", get_field_or_null)))
    )
    raw_columns = {
        name: F.get("texts", index) for index, name in enumerate(PLAY_COLUMNS)
    }
    parsers = _PARSERS | {
        "ts": partial(parsing.parse_timestamp, patterns=log_format.time_patterns)
    }
    typed_columns = raw_columns | {
        name: parse(raw_columns[name]) for name, parse in parsers.items()
    }
    return split_lines.withColumns(
        typed_columns | {f"raw_{name}": raw_columns[name] for name in parsers}
    )
