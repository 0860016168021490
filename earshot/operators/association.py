"""Contingency tables, Pearson's chi-square and Cramer's V for many column pairs in one pass.

The first column of each pair may have any cardinality. The second should be low-cardinality, such
as a flag or label, because all cells for one value of the first column are processed together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.lookup import Lookup, attach
from earshot.session import create_local_df

ColumnPairs = Sequence[tuple[str, str]]

_PAIR_COLUMNS = ["column_a", "column_b"]


def build_contingency_tables(
    df: DataFrame, pairs: ColumnPairs, weight: str | None = None
) -> DataFrame:
    """Return the non-empty cells of each pair's table, ignoring rows where either column is null.

    The output has `column_a`, `column_b`, `value_a`, `value_b` (as strings) and `n`. For
    pre-aggregated input, `weight` names the count column.
    """
    cell_structs = ", ".join(
        f"named_struct('column_a', '{a}', 'column_b', '{b}', "
        f"'value_a', string({a}), 'value_b', string({b}))"
        for a, b in pairs
    )
    return (
        df.selectExpr(f"{weight or '1L'} AS n", f"inline(array({cell_structs}))")
        .filter("value_a IS NOT NULL AND value_b IS NOT NULL")
        .groupBy(*_PAIR_COLUMNS, "value_a", "value_b")
        .agg(F.sum("n").alias("n"))
    )


def fill_empty_cells(cells_df: DataFrame) -> DataFrame:
    """Densify each pair's table by adding the missing value combinations with `n` = 0."""
    row_counts_df = cells_df.groupBy(*_PAIR_COLUMNS, "value_a").agg(
        F.expr("map_from_entries(collect_list(struct(value_b, n))) AS counts")
    )
    column_values_df = cells_df.groupBy(*_PAIR_COLUMNS).agg(
        F.collect_set("value_b").alias("headings")
    )
    return (
        attach(
            row_counts_df,
            Lookup.of(column_values_df, *_PAIR_COLUMNS),
            spread_by=["value_a"],
        )
        .withColumn("value_b", F.explode("headings"))
        .selectExpr(
            *_PAIR_COLUMNS, "value_a", "value_b", "zeroifnull(counts[value_b]) AS n"
        )
    )


def compute_association_statistics(
    cells_df: DataFrame, pairs: ColumnPairs
) -> DataFrame:
    """Return one row per pair: `n`, table shape `r` by `k`, `dof`, `chi_square` and `cramers_v`.

    With row totals R and column totals C, chi-square is n * (sum of O^2 / (R * C) - 1), which
    accounts for empty cells without materializing them. Yates' correction is applied to 2x2 tables,
    where all four cells deviate equally from their expected counts, so any one can be used. V is
    bias-corrected (Bergsma 2013) and is null where the corrected value is undefined.
    """
    row_window = Window.partitionBy(*_PAIR_COLUMNS, "value_a")
    row_totals_df = cells_df.withColumns(
        {
            "row_total": F.sum("n").over(row_window).cast("double"),
            "opens_row": F.col("value_b") == F.min("value_b").over(row_window),
        }
    )
    column_totals_df = row_totals_df.groupBy(*_PAIR_COLUMNS, "value_b").agg(
        F.expr("sum(n) AS column_total"),
        F.expr("sum(n / row_total * n) AS squares"),
        F.expr("count_if(opens_row) AS rows_opened"),
        F.expr("max(struct(n AS observed, row_total)) AS cell"),
    )
    all_pairs_df = create_local_df(
        cells_df.sparkSession, pairs, "column_a string, column_b string"
    )
    pair_totals_df = (
        column_totals_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.expr("zeroifnull(sum(column_total)) AS n"),
            F.expr("zeroifnull(sum(rows_opened)) AS r"),
            F.expr("count(value_b) AS k"),
            F.expr("sum(squares / column_total) AS ratio"),
            F.expr("max(struct(cell.observed, cell.row_total, column_total)) AS cell"),
        )
        .select("*", "cell.*")
    )
    chi_square_df = pair_totals_df.selectExpr(
        *_PAIR_COLUMNS,
        "n",
        "r",
        "k",
        "IF(n = 0, 0, (r - 1) * (k - 1)) AS dof",
        """CASE
            WHEN r < 2 OR k < 2 THEN 0D
            WHEN r = 2 AND k = 2 THEN
                pow(greatest(abs(observed - row_total * column_total / n) - 0.5D, 0D), 2)
                * pow(n, 3) / (row_total * (n - row_total) * column_total * (n - column_total))
            ELSE greatest(n * (ratio - 1), 0D)
        END AS chi_square""",
    )
    return chi_square_df.selectExpr(
        "*",
        """CASE WHEN least(r, k) > 1 AND greatest(r, k) < n THEN sqrt(
            greatest(chi_square / n - dof / (n - 1), 0D)
            / least((r - 1) / (n - 1) * (n - r), (k - 1) / (n - 1) * (n - k)))
        END AS cramers_v""",
    )


def build_association_matrix(
    statistics_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return Cramer's V for every ordered pair of `columns`, given one row per unordered pair."""
    symmetric_df = statistics_df.selectExpr(
        "stack(2, column_a, column_b, column_b, column_a) AS (column_a, column_b)",
        "cramers_v",
    )
    diagonal = [(name, name, 1.0) for name in columns]
    schema = "column_a string, column_b string, cramers_v double"
    return symmetric_df.union(
        create_local_df(statistics_df.sparkSession, diagonal, schema)
    )


def pivot_contingency_table(
    cells_df: DataFrame, pivot_values: Sequence[str]
) -> DataFrame:
    """Pivot to one row per `value_a`, with a count column for each `value_b` in `pivot_values`."""
    counts = [
        F.zeroifnull(F.sum(F.when(F.col("value_b") == value, F.col("n")))).alias(value)
        for value in pivot_values
    ]
    return (
        cells_df.groupBy("value_a").agg(*counts)
        if counts
        else cells_df.select("value_a").distinct()
    )
