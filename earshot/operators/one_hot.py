"""One-hot encoding for string columns of any cardinality, with a vocabulary fitted to the data.

Each row stores only the index of its value. The 0/1 array and the indicator columns grow with the
vocabulary, so they are derived from that index only by the outputs that need them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.literals import string_array_literal
from earshot.operators.lookup import Lookup, attach
from earshot.operators.reshape import quoted
from earshot.session import create_local_df

# Vocabularies up to this size are looked up in an array literal; larger ones use a join.
FEW_VALUES = 64


@dataclass(frozen=True)
class OneHot:
    """A one-hot encoder over a column's vocabulary, treating null as a regular category."""

    column: str
    values: tuple[str | None, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "OneHot":
        """Build the vocabulary from the distinct values, in code point order with null last."""
        return cls(column).extended(df)

    def extended(self, df: DataFrame) -> "OneHot":
        """Return a copy with the unseen values in `df` appended, sorted as in `fit`."""
        distinct_values = {
            value for (value,) in df.select(self.column).distinct().collect()
        }
        new_values = sorted(
            distinct_values - set(self.values), key=lambda value: (value is None, value)
        )
        return OneHot(self.column, (*self.values, *new_values))

    @property
    def names(self) -> tuple[str, ...]:
        """The indicator column names, in vocabulary order and case-insensitively unique."""
        names: dict[str, str] = {}
        for value in self.values:
            name = f"{self.column}_{'nan' if value is None else value}"
            while name.upper() in names:
                name += "_"
            names[name.upper()] = name
        return tuple(names.values())

    @property
    def index_name(self) -> str:
        return f"{self.column}_index"

    @property
    def array_name(self) -> str:
        return f"{self.column}_onehot"

    def label(self) -> Column:
        """Return `<column>_<value>` for each row, using `nan` for null."""
        return F.concat(F.lit(f"{self.column}_"), F.coalesce(self.column, F.lit("nan")))

    def encode(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the zero-based `<column>_index`, which is null for out-of-vocabulary values."""
        value = F.col(self.column)
        if len(self.values) <= FEW_VALUES:
            index = (
                F.nullifzero(
                    F.array_position(string_array_literal(self.values), value)
                ).cast("int")
                - 1
            )
        else:
            schema = f"{self.index_name} int, {self.column} string"
            vocabulary_df = create_local_df(
                df.sparkSession, enumerate(self.values), schema
            )
            df = attach(df, Lookup.of(vocabulary_df, self.column), spread_by=spread_by)
            index = F.col(self.index_name)
        if None in self.values:
            index = F.when(value.isNull(), self.values.index(None)).otherwise(index)
        return df.withColumn(self.index_name, index)

    def to_array(self, df: DataFrame) -> DataFrame:
        """Replace the index with the 0/1 array `<column>_onehot`, all zeros for an unknown value."""
        index = F.col(self.index_name)
        size = len(self.values)
        zero = F.lit(0)
        leading_zeros = F.array_repeat(zero, index)
        trailing_zeros = F.array_repeat(zero, size - 1 - index)
        one_hot = F.concat(leading_zeros, F.lit([1]), trailing_zeros)
        indicators = F.coalesce(one_hot, F.array_repeat(zero, size))
        encoded_df = df.withColumn(self.index_name, indicators)
        return encoded_df.withColumnRenamed(self.index_name, self.array_name)

    def to_columns(self, df: DataFrame) -> DataFrame:
        """Replace the index with one 0/1 indicator column per value."""
        indicators = [
            F.expr(f"int({self.index_name} <=> {index})").alias(name)
            for index, name in enumerate(self.names)
        ]
        return df.select("*", *indicators).drop(self.index_name)

    def from_columns(self, df: DataFrame) -> DataFrame:
        """Replace the indicator columns with the index. This is the inverse of `to_columns`."""
        names = dict.fromkeys(self.names)
        indicators = F.array(*map(quoted, names)).cast("array<int>")
        index = F.nullifzero(F.array_position(indicators, 1)).cast("int") - 1
        other_cols = [quoted(name) for name in df.columns if name not in names]
        return df.select(*other_cols, index.alias(self.index_name))
