"""Single-pass approximate aggregations using mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.context import add_platform_os
from earshot.functions import labels
from earshot.operators.roc import approximate_roc_auc
from earshot.reports.sessions import labeled_gaps
from earshot.schemas import ARTIST, OUTCOME, PLAY_CATEGORIES, TRACK, USER

# 2 ** 14 registers give a standard error of 0.8%. Small sets use sparse mode and count exactly.
HLL_LG_CONFIG_K = 14

FREQUENT_COLUMNS = (USER, "platform", TRACK, ARTIST)
GAP_PERCENTILES = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2_000


def _distinct_sketch(column: str, condition: str = "true") -> str:
    # Hash the values first because the HLL sketch ignores empty strings.
    hash_sql = f"IF({column} IS NOT NULL AND {condition}, xxhash64({column}), NULL)"
    return f"hll_sketch_agg({hash_sql}, {HLL_LG_CONFIG_K})"


def category_cardinalities(
    train: DataFrame, test: DataFrame, columns: Sequence[str] = PLAY_CATEGORIES
) -> DataFrame:
    """Return each column's exact non-null count and estimated cardinality, per log and overall."""
    metrics_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'non_null', count({name}), "
        f"'sketch', {_distinct_sketch(name)})"
        for name in columns
    )

    def build_sketches(plays: DataFrame, source: str) -> DataFrame:
        column_metrics = plays.selectExpr(
            f"array({metrics_sql}) AS figures"
        ).selectExpr("inline(figures)")
        return column_metrics.selectExpr(
            "*", f"explode(array('{source}', 'all')) AS source"
        )

    sketches = build_sketches(train, "train").union(build_sketches(test, "test"))
    return sketches.groupBy("source", "column_name").agg(
        F.expr("sum(non_null) AS non_null"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_values"),
    )


def artist_reach(plays: DataFrame) -> DataFrame:
    """Return exact `plays` and approximate distinct `listeners` and `skippers` per artist."""
    artist_plays = plays.filter(F.isnotnull(ARTIST)).withColumn(
        "skipped", labels.skipped()
    )
    return artist_plays.groupBy(F.col(ARTIST).alias("artist")).agg(
        F.expr("count(*) AS plays"),
        F.expr(f"hll_sketch_estimate({_distinct_sketch(USER)}) AS listeners"),
        F.expr(
            f"hll_sketch_estimate({_distinct_sketch(USER, 'skipped = 1')}) AS skippers"
        ),
    )


def gap_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = GAP_PERCENTILES
) -> DataFrame:
    """Estimate gap percentiles in seconds per outcome, over labeled plays with a positive gap."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        labeled_gaps(plays)
        .filter("ts_diff > 0")
        .groupBy(OUTCOME)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("ts_diff", probabilities, QUANTILE_ACCURACY).alias(
                "gaps"
            ),
        )
    )
    percentile_entries = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "gaps"))
    long_df = quantiles.select(
        OUTCOME, "n", percentile_entries.alias("percentile", "gap_seconds")
    )
    return long_df.select(OUTCOME, "percentile", "n", "gap_seconds")


def frequent_values(
    plays: DataFrame,
    columns: Sequence[str] = FREQUENT_COLUMNS,
    min_support: float = 0.01,
) -> DataFrame:
    """Find the values that account for at least `min_support` of a column's non-null rows.

    All such values are returned, and none below half that threshold. The frequent-items sketch is
    sized so that its error stays below a tenth of `min_support`.
    """
    # Null takes one top-k slot, and at most 2 / min_support values can reach half the threshold.
    k = int(2 / min_support) + 2
    max_items_tracked = int(40 / min_support)
    metrics_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'total', count({name}), "
        f"'leaders', approx_top_k({name}, {k}, {max_items_tracked}))"
        for name in columns
    )
    return (
        plays.selectExpr(f"array({metrics_sql}) AS figures")
        .selectExpr("inline(figures)")
        .selectExpr("column_name", "inline(leaders) AS (value, approx_plays)", "total")
        .filter(f"value IS NOT NULL AND approx_plays >= {0.75 * min_support}D * total")
    )


def gap_auc_by_os(plays: DataFrame) -> DataFrame:
    """Estimate the AUC per operating system, using the negated gap as the score for the target."""
    scored = add_platform_os(labeled_gaps(plays)).withColumn(
        "score", F.expr("-gap_micros")
    )
    known_os_plays = scored.filter("platform_os IS NOT NULL")
    return approximate_roc_auc(known_os_plays, ["platform_os"], "score", "target")
