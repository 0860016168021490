"""Queries for the skip report and its sections. All run on the training log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.report import report_from_files
from earshot.reports import skip_rates
from earshot.schemas import OUTCOME, PLAY_ID, USER
from earshot.session import run_concurrently
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.sinks import write_table
from earshot.sources.stored import read_table, read_training_plays
from earshot.storage.workspace import new_staging_path


def skip_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the report from the raw training files, write each section and return all metrics."""
    log_lines = read_table(spark, data_dir, "log_lines")
    return report_from_files(
        spark, log_lines, output_dir or new_staging_path(spark, "report")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of skipped and non-skipped plays."""
    return skip_rates.label_distribution(read_training_plays(spark, data_dir))


def skip_rate_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate per artist."""
    return skip_rates.skip_rates_by_artist(read_training_plays(spark, data_dir))


def top_artists_by_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists with the highest skip rate."""
    return skip_rates.top_artists(read_training_plays(spark, data_dir))


def top_artists_by_skip_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by Wilson lower bound on skip rate, penalizing small samples."""
    return skip_rates.top_artists_by_wilson_bound(read_training_plays(spark, data_dir))


def skip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate by UTC hour of day."""
    return skip_rates.by_hour(read_training_plays(spark, data_dir))


def skip_rate_by_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate with shuffle on and off."""
    return skip_rates.by_shuffle(read_training_plays(spark, data_dir))


def skip_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate per listener."""
    return skip_rates.skip_rates_by_user(read_training_plays(spark, data_dir))


def user_skip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of listener skip rates."""
    rates = skip_rates.user_skip_rate_distribution(read_training_plays(spark, data_dir))
    return skip_rates.rate_histogram(rates)


def user_skip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of listener skip rates, to overlay on the histogram."""
    rates = skip_rates.user_skip_rate_distribution(read_training_plays(spark, data_dir))
    return skip_rates.rate_density(rates)


def platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw platform strings by play count and flag the top five."""
    return skip_rates.platform_counts(read_training_plays(spark, data_dir))


def filter_top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter plays to the five most common platforms, to analyze the main devices separately."""
    plays = skip_rates.filter_to_top_platforms(read_training_plays(spark, data_dir))
    return plays.select(PLAY_ID, "ts", USER, "platform", OUTCOME)


def skip_rate_by_platform_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate by UTC hour for each of the five most common platforms."""
    return skip_rates.by_platform_hour(read_training_plays(spark, data_dir))


def skip_rate_by_catalog_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate by popularity, duration, explicit flag, release decade and language."""
    plays = read_training_plays(spark, data_dir)
    return skip_rates.skip_rates_by_catalog_traits(
        plays, *read_stored_catalogs(spark, data_dir)
    )


def skip_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of listener counts and skip rates by OS, weekday, time of day and shuffle."""
    return skip_rates.build_skip_rate_cube(read_training_plays(spark, data_dir))


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise contingency tables for platform, the flags and the skip label."""
    return skip_rates.contingency_tables(read_training_plays(spark, data_dir))


def chi_square_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson's chi-square for each pair among platform, the flags and the skip label."""
    statistics = skip_rates.pair_statistics(read_training_plays(spark, data_dir))
    return statistics.select("column_a", "column_b", "n", "dof", "chi_square")


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cramer's V association matrix for platform, the flags and the skip label."""
    return skip_rates.cramers_v_matrix(read_training_plays(spark, data_dir))


def export_association_grids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pivoted contingency tables and association matrix; return the platform pivot."""
    output_dir = output_dir or new_staging_path(spark, "grids")
    pivots = skip_rates.build_association_pivots(read_training_plays(spark, data_dir))
    write_tasks = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in pivots.items()
    ]
    return dict(zip(pivots, run_concurrently(spark, write_tasks)))["platform"]


def category_target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical play column's association with the target, for feature selection."""
    return skip_rates.target_association(read_training_plays(spark, data_dir))
