"""Pre-training diagnostics for the dataset splits and their features."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.features.context import add_labels, add_local_time
from earshot.features.enrichment import Catalogs
from earshot.features.history import REPEAT_COUNTS, add_sequence_features
from earshot.features.holdout import TEST, TRAIN, VALID, Holdout, add_split
from earshot.features.table import SESSION_FEATURES
from earshot.operators.distribution import population_stability_index, summarize
from earshot.operators.reshape import union_all
from earshot.operators.roc import roc_auc
from earshot.schemas import EPISODE, PLAY_ID, TRACK, USER
from earshot.session import create_local_df, run_concurrently
from earshot.storage.workspace import stage

_PLAY_LEVEL_FEATURES = ("hour", *SESSION_FEATURES, *REPEAT_COUNTS)
_TITLE_LEVEL_FEATURES = ("popularity", "duration_ms")
NUMERIC_FEATURES = (*_PLAY_LEVEL_FEATURES, *_TITLE_LEVEL_FEATURES)


def split_summary(plays: DataFrame) -> DataFrame:
    """Summarize each split's size, label balance, id and time ranges, and users not in training."""
    user_stats = (
        add_split(add_labels(plays))
        .groupBy("split", USER)
        .agg(
            F.expr("count(*) AS plays"),
            F.expr("sum(target) AS positives"),
            F.expr(f"min({PLAY_ID}) AS min_obs_id"),
            F.expr(f"max({PLAY_ID}) AS max_obs_id"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )
    # Each user's window partition has at most three rows, one per split.
    seen_in_train = F.bool_or(F.col("split") == TRAIN).over(Window.partitionBy(USER))
    return (
        user_stats.withColumn("seen", seen_in_train)
        .groupBy("split")
        .agg(
            F.expr("sum(plays) AS plays"),
            F.expr(
                f"IF(split = '{TEST}', NULL, sum(positives) / sum(plays)) AS target_rate"
            ),
            F.expr("min(min_obs_id) AS min_obs_id"),
            F.expr("max(max_obs_id) AS max_obs_id"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr(f"count({USER}) AS users"),
            F.expr(f"count_if({USER} IS NOT NULL AND NOT seen) AS unseen_users"),
        )
    )


def unpivot_features(
    plays: DataFrame, tracks: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Unpivot the `NUMERIC_FEATURES` to `split`, `target`, `feature`, `value` and a `plays` count.

    Catalog features are joined to per-title counts, so the plays are shuffled only once.
    """
    labeled = add_labels(plays)
    holdout, catalogs, sequence_features = run_concurrently(
        plays.sparkSession,
        [
            lambda: Holdout.of(labeled),
            lambda: Catalogs.of(tracks, episodes, _TITLE_LEVEL_FEATURES),
            lambda: add_sequence_features(add_local_time(labeled)),
        ],
    )
    keys = ["split", "target"]
    play_features = holdout.assign(sequence_features).withColumn("plays", F.lit(1))
    title_counts = (
        holdout.assign(labeled)
        .groupBy(*keys, TRACK, EPISODE)
        .agg(F.count("*").alias("plays"))
    )
    title_features = catalogs.enrich_totals(
        stage(title_counts), spread_by=[TRACK, EPISODE]
    )
    return union_all(
        df.unpivot([*keys, "plays"], list(columns), "feature", "value")
        for df, columns in (
            (play_features, _PLAY_LEVEL_FEATURES),
            (title_features, _TITLE_LEVEL_FEATURES),
        )
    )


def feature_summary(feature_values: DataFrame) -> DataFrame:
    """Compute exact summary statistics per split and feature from `unpivot_features` output."""
    return summarize(feature_values, ["split", "feature"], "value", weight="plays")


def feature_drift(feature_values: DataFrame) -> DataFrame:
    """Compute each feature's population stability index in the valid and test splits versus train.

    As a rule of thumb, a `psi` below 0.1 is stable and one above 0.25 calls for retraining.
    """
    return population_stability_index(
        feature_values, ["feature"], "value", "split", base=TRAIN, weight="plays"
    )


def feature_auc(feature_values: DataFrame) -> DataFrame:
    """Compute the exact univariate AUC of each feature on the train and valid splits."""
    keys = ["split", "feature"]
    splits = [TRAIN, VALID]
    auc_df = roc_auc(
        feature_values.filter(feature_values.split.isin(splits)),
        keys,
        "value",
        "target",
        "plays",
    )
    expected_keys = create_local_df(
        feature_values.sparkSession,
        product(splits, NUMERIC_FEATURES),
        "split string, feature string",
    )
    return expected_keys.join(auc_df, keys, "left").fillna(
        0, ["positives", "negatives"]
    )
