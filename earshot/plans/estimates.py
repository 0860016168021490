"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from earshot.reports import sketches
from earshot.sources.stored import read_all_plays, read_table, read_training_plays


def approx_category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column, to size the dictionaries."""
    train_df = read_training_plays(spark, data_dir)
    return sketches.category_cardinalities(
        train_df, read_table(spark, data_dir, "test_plays")
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users played each artist and how many skipped them."""
    return sketches.artist_reach(read_training_plays(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the gap between plays by outcome, to assess the session threshold."""
    return sketches.gap_quantiles(read_all_plays(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, platforms, titles and artists that account for about 1% of plays or more."""
    return sketches.frequent_values(read_all_plays(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of a short gap as a skip predictor for each operating system."""
    return sketches.gap_auc_by_os(read_all_plays(spark, data_dir))
