"""DataFrame reshaping helpers for flattening nested schemas and unpivoting wide tables."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name for `col`, so that it may contain any characters.

    The result is not safe in SQL text, where Spark expands `${...}` even between backticks.
    """
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    The optimizer inlines an ordinary expression into every filter that uses it, but not a generator.
    """
    return F.explode(F.array(expr))


def leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path of every non-struct field, without descending into arrays."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in leaf_paths(field.dataType))
        else:
            yield (field.name,)


def prune_schema(
    schema: StructType, flat_names: Collection[str], prefix: str = ""
) -> StructType:
    """Prune a nested schema to the fields that `flatten` maps to the columns in `flat_names`."""
    pruned_schema = StructType()
    for field in schema:
        if isinstance(field.dataType, StructType):
            if nested_schema := prune_schema(
                field.dataType, flat_names, f"{prefix}{field.name}_"
            ):
                pruned_schema.add(field.name, nested_schema)
        elif prefix + field.name in flat_names:
            pruned_schema.add(field)
    return pruned_schema


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested fields into columns named by path: `album.type` becomes `album_type`."""
    paths = leaf_paths(df.schema)
    return df.select(
        *[
            F.col(".".join(map(quoted, path))).alias(separator.join(path))
            for path in paths
        ]
    )


def unpivot_as_strings(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `value_cols` into `column_name` and `value`, casting the values to strings."""
    string_cols = [
        F.col(quoted(name)).cast("string").alias(name) for name in value_cols
    ]
    return df.unpivot(list(id_cols), string_cols, "column_name", "value")


def null_counts(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return `column_name`, `null_count` (including NaN) and `total` for every column, in one pass.

    For pre-aggregated input, `weight` names the row count column.
    """
    row_weight, count_exprs = F.expr(weight), []
    for field in df.drop(weight).schema:
        value = F.col(quoted(field.name))
        is_missing = value.isNull()
        if isinstance(field.dataType, DoubleType | FloatType):
            is_missing |= value.isNaN()
        count_exprs.append(
            F.zeroifnull(F.sum(F.when(is_missing, row_weight))).alias(field.name)
        )
    wide_df = df.select(F.zeroifnull(F.sum(row_weight)).alias("_total"), *count_exprs)
    long_df = wide_df.unpivot("_total", None, "column_name", "null_count")
    return long_df.selectExpr("column_name", "null_count", "_total AS total")
