"""ROC curves and AUC, computed for any number of groups at once.

Rows are pre-aggregated by distinct score, so only the counts are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.ordered import group_sum, scan_ordered_groups, sum_preceding
from earshot.storage.workspace import stage


def _class_counts(label_col: str, weight: str = "1") -> list[Column]:
    return [
        F.expr(f"sum(IF({label_col} = 1, {weight}, 0)) AS positives"),
        F.expr(f"sum(IF({label_col} = 0, {weight}, 0)) AS negatives"),
    ]


def _counts_by_score(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    weight: str = "1",
) -> DataFrame:
    scored_df = df.filter(F.isnotnull(score_col))
    return stage(
        scored_df.groupBy(*keys, score_col).agg(*_class_counts(label_col, weight))
    )


def _auc_aggregate() -> Column:
    """Compute AUC from per-score class counts and `negatives_below`. Ties count as 0.5."""
    return F.expr("""try_divide(
            sum(positives * (negatives_below + negatives / 2)),
            double(sum(positives)) * sum(negatives))""")


def roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    weight: str = "1",
) -> DataFrame:
    """Return `positives`, `negatives` and the exact `auc` per group (null if a class is absent).

    Labels must be 0 or 1. Rows with a null score are excluded. Each row counts `weight` times.
    """
    counts_df = _counts_by_score(df, keys, score_col, label_col, weight)
    ranked_df = scan_ordered_groups(
        counts_df, keys, [score_col], {"negatives_below": sum_preceding("negatives")}
    )
    return ranked_df.groupBy(*keys).agg(
        F.expr("zeroifnull(sum(positives)) AS positives"),
        F.expr("zeroifnull(sum(negatives)) AS negatives"),
        _auc_aggregate().alias("auc"),
    )


def threshold_curve(df: DataFrame, value_col: str, label_col: str) -> DataFrame:
    """Compute TPR, FPR and precision at each distinct value t, classifying values <= t as positive."""
    counts_df = _counts_by_score(df, [], value_col, label_col)
    aggregates = {
        "positives_below": sum_preceding("positives"),
        "negatives_below": sum_preceding("negatives"),
        "all_positives": group_sum("positives"),
        "all_negatives": group_sum("negatives"),
    }
    return scan_ordered_groups(counts_df, [], [value_col], aggregates).selectExpr(
        value_col,
        "positives_below + positives AS true_positives",
        "negatives_below + negatives AS false_positives",
        "try_divide(true_positives, all_positives) AS tpr",
        "try_divide(false_positives, all_negatives) AS fpr",
        "true_positives / (true_positives + false_positives) AS precision",
    )


def approximate_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    quantiles: int = 500,
) -> DataFrame:
    """Return exact `positives` and `negatives` per group, and `approx_auc` within 2 / `quantiles`.

    A single pass builds a quantile sketch of each class's scores. Each class is then represented by
    evenly spaced quantiles, so the error bound does not depend on the score distribution.
    """
    probabilities = (
        f"array({', '.join(f'{(i + 0.5) / quantiles}D' for i in range(quantiles))})"
    )
    class_quantiles = [
        F.expr(
            f"percentile_approx(IF({label_col} = {label}, {score_col}, NULL), {probabilities}, {4 * quantiles})"
        )
        for label in (0, 1)
    ]
    sketches_df = df.groupBy(*keys).agg(
        F.struct(*_class_counts(label_col)).alias("_exact"),
        F.array(*class_quantiles).alias("_by_label"),
    )
    points_df = sketches_df.select(
        *keys, "_exact", F.posexplode("_by_label").alias(label_col, "_scores")
    ).select(*keys, "_exact", label_col, F.explode("_scores").alias(score_col))
    counts_df = points_df.groupBy(*keys, "_exact", score_col).agg(
        *_class_counts(label_col)
    )
    # A group has at most 2 * quantiles rows here, so a plain window is safe.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(score_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = counts_df.withColumn(
        "negatives_below", F.zeroifnull(F.sum("negatives").over(preceding_window))
    )
    estimates_df = ranked_df.groupBy(*keys, "_exact").agg(
        _auc_aggregate().alias("approx_auc")
    )
    return estimates_df.select(*keys, "_exact.*", "approx_auc")
