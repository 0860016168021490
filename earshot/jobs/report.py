"""Compute the chart data for the skip report from the raw training log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.reshape import union_all
from earshot.reports import skip_rates
from earshot.schemas import ARTIST, FLAGS, OUTCOME, USER
from earshot.session import run_concurrently
from earshot.sources import play_logs
from earshot.sources.sinks import write_table
from earshot.storage.workspace import stage, staging_scope

_EMPTY_STRING_SQL = "''"

# For each section, the SQL expressions for the `item`, `sub_item` and `value` of its metrics.
_SECTION_METRICS = {
    "size": ("'rows'", _EMPTY_STRING_SQL, "plays"),
    "label_distribution": ("skipped", _EMPTY_STRING_SQL, "share"),
    "top_artists_by_skip_rate": ("artist", _EMPTY_STRING_SQL, "skip_rate"),
    "skip_rate_by_hour": ("hour", _EMPTY_STRING_SQL, "skip_rate"),
    "skip_rate_by_shuffle": ("shuffle", _EMPTY_STRING_SQL, "skip_rate"),
    "user_skip_histogram": ("bin", _EMPTY_STRING_SQL, "users"),
    "user_skip_density": ("point", _EMPTY_STRING_SQL, "scaled_density"),
    "cramers_v_matrix": ("column_a", "column_b", "cramers_v"),
    "skip_rate_by_platform_hour": ("platform", "hour", "skip_rate"),
}


@staging_scope()
def report_from_files(
    spark: SparkSession,
    logs: DataFrame | str,
    output_dir: str,
    log_format: play_logs.LogFormat = play_logs.STANDARD_FORMAT,
) -> DataFrame:
    """Run `write_report` on raw logs, given as a folder or as a DataFrame of lines.

    Only training files are read, and parsing is lenient: a play with a malformed timestamp or flag
    still counts toward metrics that do not need that value.
    """
    lines = play_logs.read_log_lines(spark, logs).filter(play_logs.is_training_file())
    report_columns = ["ts", USER, "platform", ARTIST, OUTCOME, *FLAGS]
    plays = stage(
        play_logs.parse_plays_leniently(lines, log_format).select(*report_columns)
    )
    return write_report(plays, output_dir)


def write_report(plays: DataFrame, output_dir: str) -> DataFrame:
    """Write one table per section under `output_dir`, and return all metrics in long format."""

    def write_section(section: str, build: Callable[[], DataFrame]) -> DataFrame:
        item, sub_item, value = _SECTION_METRICS[section]
        return write_table(build(), f"{output_dir}/{section}").selectExpr(
            f"'{section}' AS section",
            f"string({item}) AS item",
            f"string({sub_item}) AS sub_item",
            f"double({value}) AS value",
        )

    user_rates = skip_rates.user_skip_rate_distribution(plays)
    section_builders = {
        "cramers_v_matrix": partial(skip_rates.cramers_v_matrix, plays),
        "skip_rate_by_platform_hour": partial(skip_rates.by_platform_hour, plays),
        "top_artists_by_skip_rate": partial(skip_rates.top_artists, plays),
        "skip_rate_by_hour": partial(skip_rates.by_hour, plays),
        "skip_rate_by_shuffle": partial(skip_rates.by_shuffle, plays),
        "user_skip_histogram": partial(skip_rates.rate_histogram, user_rates),
        "user_skip_density": partial(skip_rates.rate_density, user_rates),
        "label_distribution": partial(skip_rates.label_distribution, plays),
        "size": partial(plays.selectExpr, "count(*) AS plays"),
    }
    write_tasks = [
        partial(write_section, *section) for section in section_builders.items()
    ]
    return union_all(run_concurrently(plays.sparkSession, write_tasks))
