"""Distribution statistics for numeric columns: histogram, density, exact summary and drift."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.ordered import group_sum, scan_ordered_groups, sum_preceding
from earshot.storage.workspace import stage, stage_with_metrics


@dataclass(frozen=True)
class Distribution:
    """The non-null values of a column, staged as `value`, with their summary statistics."""

    values: DataFrame
    n: int
    low: float
    high: float
    stddev: float

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Distribution":
        values_df, metrics = stage_with_metrics(
            df.select(F.col(column).cast("double").alias("value")).dropna(),
            n=F.count("*"),
            low=F.min("value"),
            high=F.max("value"),
            stddev=F.stddev_samp("value"),
        )
        return cls(values_df, **{name: metric or 0 for name, metric in metrics.items()})

    def histogram(self, bins: int) -> DataFrame:
        """Return `bin`, `bin_start`, `bin_end` and `n` for equal-width bins over the value range.

        Empty bins are included, and the last bin includes its upper edge. If all values are equal,
        the bins cover a range of width 1 centred on them. Empty input returns no rows.
        """
        margin = 0.5 if self.low == self.high else 0.0
        low = self.low - margin
        span = (self.high + margin) - (self.low - margin)
        bin_index = F.least(
            F.floor(bins * (F.col("value") - low) / span), F.lit(bins - 1)
        )
        binned_df = self.values.select(bin_index.cast("int").alias("bin"), "value")
        all_bins_df = self.values.sparkSession.range(
            bins if self.n else 0, numPartitions=1
        )
        counts_df = (
            binned_df.unionByName(
                all_bins_df.selectExpr("int(id) AS bin"), allowMissingColumns=True
            )
            .groupBy("bin")
            .agg(F.count("value").alias("n"))
        )
        return counts_df.select(
            "bin",
            (low + F.col("bin") * span / bins).alias("bin_start"),
            (low + (F.col("bin") + 1) * span / bins).alias("bin_end"),
            "n",
        )

    def density(self, points: int, bins: int) -> DataFrame:
        """Estimate the Gaussian kernel `density` at evenly spaced `x`, using Scott's (1992) rule.

        `scaled_density` is scaled to match a histogram with `bins` bins. Input with zero variance
        returns no rows.
        """
        span = float(self.high - self.low)
        bandwidth = self.stddev * self.n**-0.2 if span else 1.0
        x = self.low + F.col("point") * span / (points - 1)
        distance = (x - F.col("value")) / bandwidth
        kernel_sum = F.sum(F.col("count") * F.exp(-0.5 * distance * distance))
        density = kernel_sum / (self.n * bandwidth * math.sqrt(2 * math.pi))
        value_counts_df = self.values.filter(F.lit(span > 0)).groupBy("value").count()
        return (
            value_counts_df.selectExpr(
                "*", f"explode(sequence(0, {points - 1})) AS point"
            )
            .groupBy("point")
            .agg(
                x.alias("x"),
                density.alias("density"),
                (density * self.n * span / bins).alias("scaled_density"),
            )
        )


def summarize(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Compute summary statistics per group, counting each row `weight` times.

    Return `n`, `nulls`, `mean`, sample `stddev`, `minimum`, exact `median` and `maximum`. The median
    is located by a cumulative count, because Spark's exact percentile collects all of a group's
    distinct values in one task.
    """
    counts_df = stage(
        df.groupBy(*keys, F.col(value_col).cast("double").alias("x")).agg(
            F.expr(f"sum(IF({value_col} IS NULL, 0, {weight})) AS n"),
            F.expr(f"sum(IF({value_col} IS NULL, {weight}, 0)) AS nulls"),
        )
    )
    ranked_df = scan_ordered_groups(
        counts_df,
        keys,
        ["x"],
        {
            "below": sum_preceding("n"),
            "size": group_sum("n"),
            "total": group_sum("x * n"),
        },
    )

    def value_at(index: str) -> str:
        return f"max(IF({index} BETWEEN below AND below + n - 1, x, NULL))"

    squared_deviations = "sum(n * pow(x - try_divide(total, size), 2))"
    return ranked_df.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(nulls) AS nulls"),
        F.expr("try_divide(sum(x * n), sum(n)) AS mean"),
        F.expr(f"sqrt(try_divide({squared_deviations}, sum(n) - 1)) AS stddev"),
        F.expr("min(x) AS minimum"),
        F.expr(
            f"({value_at('(size - 1) DIV 2')} + {value_at('size DIV 2')}) / 2 AS median"
        ),
        F.expr("max(x) AS maximum"),
    )


def population_stability_index(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sample_col: str,
    base: str,
    weight: str = "1",
    bins: int = 10,
) -> DataFrame:
    """Compute each sample's population stability index `psi` against the `base` sample, per group.

    Bins are exact quantiles of the baseline: a value's bin is determined by the fraction of the
    baseline below it. Nulls get their own bin. To keep the index finite, every bin that is non-empty
    in any sample is smoothed by adding 0.5 in all samples. `n` is the sample's total `weight`.
    """
    counts_df = stage(
        df.groupBy(*keys, value_col, sample_col).agg(
            F.expr(f"sum({weight}) AS n"), (F.col(sample_col) == base).alias("is_base")
        )
    )
    # The baseline sorts last among ties, so equal values fall in the same bin.
    base_count = f"IF(is_base AND {value_col} IS NOT NULL, n, 0)"
    aggregates = {"below": sum_preceding(base_count), "size": group_sum(base_count)}
    quantile = f"least({bins} * below DIV greatest(size, 1), {bins - 1})"
    bin_counts_df = (
        scan_ordered_groups(
            counts_df, keys, [value_col, "is_base", sample_col], aggregates
        )
        .groupBy(
            *keys, sample_col, F.expr(f"IF({value_col} IS NULL, -1, {quantile}) AS bin")
        )
        .agg(F.sum("n").alias("n"))
    )
    histograms_df = bin_counts_df.groupBy(*keys, sample_col).agg(
        F.sum("n").alias("n"),
        F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"),
    )
    # Each group now has only one row per sample, so a plain window is safe.
    group_window = Window.partitionBy(*keys)
    sample_histogram = F.struct("n", "counts")
    comparison_df = histograms_df.withColumns(
        {
            "filled": F.array_distinct(
                F.flatten(F.collect_list(F.map_keys("counts")).over(group_window))
            ),
            "base": F.first(
                F.when(F.col(sample_col) == base, sample_histogram), ignorenulls=True
            ).over(group_window),
        }
    )

    def smoothed_fraction(histogram: Column, bin_index: Column) -> Column:
        count = F.zeroifnull(histogram["counts"][bin_index])
        return (count + 0.5) / (histogram["n"] + 0.5 * F.size("filled"))

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        actual = smoothed_fraction(sample_histogram, bin_index)
        expected = smoothed_fraction(F.col("base"), bin_index)
        return acc + (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(F.sort_array("filled"), F.lit(0.0), add_psi_term)
    return comparison_df.filter(F.col(sample_col) != base).select(
        sample_col, *keys, "n", psi.alias("psi")
    )
