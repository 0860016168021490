"""Evaluation metrics for a fitted model. All AUC values are exact."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.features.holdout import TRAIN, VALID
from earshot.model.classifier import SkipModel
from earshot.model.inputs import VECTOR
from earshot.operators.reshape import union_all
from earshot.operators.roc import roc_auc
from earshot.schemas import USER
from earshot.storage.workspace import stage, staging_scope

MIN_PROBABILITY = 1e-15
CALIBRATION_BINS = 10

# Number of trees evaluated per query plan when computing the boosting curve.
TREES_PER_PASS = 25


@staging_scope()
def overall_auc(model: SkipModel, rows: DataFrame) -> float | None:
    """Return the model's AUC on labeled feature rows, or None if either class is missing."""
    # Materialize the scores, or the filter for missing values would compute each one twice.
    scored_df = stage(model.score(rows).select("target", "pred_proba"))
    return roc_auc(scored_df, [], "pred_proba", "target").first().auc


def evaluate_by_split(model: SkipModel, labeled_df: DataFrame) -> DataFrame:
    """Compute `plays`, `positives`, `auc` and `log_loss` for each split."""
    scored_df = stage(model.score(labeled_df).select("split", "target", "pred_proba"))
    likelihood = (
        f"greatest(IF(target = 1, pred_proba, 1 - pred_proba), {MIN_PROBABILITY})"
    )
    loss_df = scored_df.groupBy("split").agg(
        F.count("*").alias("plays"), F.expr(f"avg(-ln({likelihood})) AS log_loss")
    )
    metrics_df = loss_df.join(
        roc_auc(scored_df, ["split"], "pred_proba", "target"), "split"
    )
    return metrics_df.select("split", "plays", "positives", "auc", "log_loss")


def compute_calibration(
    model: SkipModel, labeled_df: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean prediction and observed rate per split and equal-width probability `bin`."""
    bin_index = F.least(
        F.floor(F.col("pred_proba") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return (
        model.score(labeled_df)
        .groupBy("split", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("plays"),
            F.avg("pred_proba").alias("mean_proba"),
            F.avg("target").alias("target_rate"),
        )
    )


def evaluate_by_listener(
    model: SkipModel, train_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Compute the AUC and mean predicted probability for each listener in `valid_df`."""
    scored_df = stage(
        model.score(valid_df.filter(F.isnotnull(USER))).select(
            USER, "target", "pred_proba"
        )
    )
    listener_stats_df = scored_df.groupBy(USER).agg(
        F.count("*").alias("plays"), F.avg("pred_proba").alias("mean_proba")
    )
    train_listeners_df = (
        train_df.select(USER).distinct().withColumn("seen_in_train", F.lit(True))
    )
    return (
        listener_stats_df.join(roc_auc(scored_df, [USER], "pred_proba", "target"), USER)
        .join(train_listeners_df, USER, "left")
        .fillna(False, "seen_in_train")
        .select(USER, "plays", "positives", "seen_in_train", "mean_proba", "auc")
    )


def compute_boosting_curve(
    model: SkipModel, labeled_df: DataFrame, trees_per_pass: int = TREES_PER_PASS
) -> DataFrame:
    """Compute the train and validation AUC after each boosting round.

    Each tree is evaluated once. AUC is computed on the margin (the cumulative weighted sum of tree
    outputs), which ranks plays exactly as the probability does.
    """
    rows = model.inputs.with_vector(labeled_df).select(
        "split", "target", VECTOR, F.lit(0.0).alias("margin_0")
    )
    weighted_trees = enumerate(
        zip(model.classifier.trees, model.classifier.treeWeights), start=1
    )
    auc_dfs = []
    for tree_batch in batched(weighted_trees, trees_per_pass):
        if auc_dfs:
            rows = stage(rows.select("split", "target", VECTOR, rows.columns[-1]))
        for round_num, (tree, weight) in tree_batch:
            predictions_df = tree.transform(rows, {tree.featuresCol: VECTOR})
            margin_expr = f"margin_{round_num - 1} + {weight!r}D * prediction AS margin_{round_num}"
            rows = predictions_df.selectExpr(*rows.columns, margin_expr)
        margin_entries = ", ".join(
            f"{round_num}, margin_{round_num}" for round_num, _ in tree_batch
        )
        unpivoted_df = rows.selectExpr(
            "split", "target", f"explode(map({margin_entries})) AS (round, margin)"
        )
        auc_dfs.append(roc_auc(unpivoted_df, ["split", "round"], "margin", "target"))

    def pivot_metric(split: str, metric_expr: str, suffix: str) -> Column:
        return F.expr(
            f"max(IF(split = '{split}', {metric_expr}, NULL)) AS {split}_{suffix}"
        )

    return (
        union_all(auc_dfs)
        .groupBy("round")
        .agg(
            *[pivot_metric(split, "auc", "auc") for split in (TRAIN, VALID)],
            *[
                pivot_metric(split, "positives + negatives", "plays")
                for split in (TRAIN, VALID)
            ],
        )
    )
