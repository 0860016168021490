"""Exact running aggregates over ordered groups of any size.

A plain window sends each group to one task, which fails when one listener accounts for a third of
the plays or when the window is unpartitioned. This module range-partitions large groups into
buckets. The window runs within each bucket, and per-bucket aggregates supply the contribution of
the group's other buckets. If no group is large, this reduces to a plain window.

For example, `sum_preceding` over one group split into three buckets:

    value             4  1  2 | 3  5 | 1  1
    within bucket     0  4  5 | 0  3 | 0  1
    earlier buckets   0  0  0 | 7  7 | 15 15
    result            0  4  5 | 7 10 | 15 16
"""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from earshot.operators.balance import BucketSample, sample_for_bucketing
from earshot.operators.lookup import Lookup, attach
from earshot.operators.reshape import union_all
from earshot.storage.workspace import stage

# Approximate rows per range partition when sorting the sample that determines bucket boundaries.
STRETCH_ROWS = 10_000

_PIECE = "_piece"
_GROUP = "_group"
_CARRIED = "_carried"

_BEFORE = (Window.unboundedPreceding, -1)
_AFTER = (1, Window.unboundedFollowing)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of a SQL expression over a window frame; see the factory functions below."""

    value: str
    aggregate: str
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]

    def over(self, expr: str, window: WindowSpec) -> Column:
        if self.frame == _AFTER:
            # Use lead(), because aggregating over an unbounded following frame takes quadratic time.
            return F.expr(f"lead({expr}) IGNORE NULLS").over(window)
        return F.expr(f"{self.aggregate}({expr})").over(window.rowsBetween(*self.frame))


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)


def sum_preceding(expr: str) -> WindowAggregate:
    """Sum `expr` over the preceding rows in the group, returning 0 for the first row."""
    return WindowAggregate(expr, "sum", _null_safe_add, _BEFORE)


def count_preceding() -> WindowAggregate:
    """Count the preceding rows in the group."""
    return sum_preceding("1")


def max_preceding(expr: str) -> WindowAggregate:
    """Take the maximum of `expr` over the preceding rows in the group, or null if there is none."""
    return WindowAggregate(expr, "max", F.greatest, _BEFORE)


def next_non_null_monotonic(expr: str) -> WindowAggregate:
    """Take the group's next non-null value of `expr`, which must be non-decreasing in sort order."""
    return WindowAggregate(expr, "min", F.least, _AFTER)


def group_sum(expr: str) -> WindowAggregate:
    """Sum `expr` over the whole group."""
    return WindowAggregate(expr, "sum", _null_safe_add, _WHOLE)


@dataclass(frozen=True)
class PriorOccurrences:
    """The total `weight` of the group's preceding rows with the same `column` value (null-safe)."""

    column: str
    weight: str = "1"


def _group_counts_by_column(
    occurrences: Mapping[str, PriorOccurrences],
) -> dict[str, list[str]]:
    """Map each column to the names of its occurrence counts, so that they can share one sort."""
    names_by_column: dict[str, list[str]] = {}
    for name, spec in occurrences.items():
        names_by_column.setdefault(spec.column, []).append(name)
    return names_by_column


@dataclass(frozen=True)
class OrderedGroups:
    """The rows of `source`, grouped by `keys` and sorted by `order`, with their bucket boundaries.

    Null is a regular key value, and empty `keys` make the whole table one group. The sort is
    ascending with nulls first, and `order` should be unique within a group. The boundaries (`cuts`)
    only affect how work is distributed across `tasks`, never the results.
    """

    source: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[dict, ...] = ()
    tasks: int = 1

    @classmethod
    def of(
        cls, source: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Choose bucket boundaries from a sample sized by cluster configuration, not data volume."""
        unsplit = cls(source, tuple(keys), tuple(order))
        sample = sample_for_bucketing(source)
        if sample is None:
            return unsplit
        # A sampled sort key becomes a boundary only if its group has a full bucket on both sides.
        step = sample.rows_per_piece
        boundaries_expr = f"""filter(places, (place, i) -> i % {step} = 0
            AND get(places, i - {step}).{_GROUP} = get(places, i + {step}).{_GROUP})"""
        json_expr = f"to_json(sort_array(flatten(collect_list({boundaries_expr}))))"
        (boundaries_json,) = unsplit._stretches(sample).selectExpr(json_expr).first()
        return replace(
            unsplit, cuts=tuple(json.loads(boundaries_json)), tasks=sample.tasks
        )

    def is_cut(self) -> Column:
        """Return whether a row belongs to a group that is split into buckets."""
        return self._group().isin(sorted({boundary[_GROUP] for boundary in self.cuts}))

    def scan(
        self, *steps: Mapping[str, WindowAggregate], **occurrences: PriorOccurrences
    ) -> DataFrame:
        """Add one column per window aggregate and occurrence count, shuffling the rows once.

        Aggregates can reference columns of the source and of earlier steps. Occurrence counts
        require at least one non-null `order` column in every row. If any group is split, the source
        is read a second time to compute the per-bucket aggregates.
        """
        rows = self.source.withColumns(
            {
                name: F.expr(spec.weight).cast("bigint")
                for name, spec in occurrences.items()
            }
        )
        if not self.cuts:
            # Every group fits in one task. With no keys, that means the whole table does.
            if occurrences:
                partitioned_df = rows.repartition(*self.keys) if self.keys else rows
                rows = self._count_repeats(partitioned_df, occurrences)
            for aggregates in steps:
                rows = self._measure(rows, aggregates)
            return rows

        skewed_df = self._with_piece(rows.filter(self.is_cut()))
        if len(steps) + bool(occurrences) > 1:
            exprs = [agg.value for aggregates in steps for agg in aggregates.values()]
            required_cols = {
                *re.findall(r"\w+", " ".join(exprs)),
                *self._partition,
                *self.order,
            }
            required_cols |= {
                *occurrences,
                *[spec.column for spec in occurrences.values()],
            }
            skewed_df = stage(
                skewed_df.select(
                    [name for name in skewed_df.columns if name in required_cols]
                )
            )
        rows = self._with_piece(rows)
        if occurrences:
            combined_df = self._spread(
                union_all([rows, self._carried_repeats(skewed_df, occurrences)])
            )
            rows = self._count_repeats(combined_df, occurrences).filter(
                F.isnull(_CARRIED)
            )
        else:
            rows = self._spread(rows)
        for aggregates in steps:
            offsets_df = self._other_pieces(skewed_df, aggregates)
            skewed_df, rows = (
                self._measure(df, aggregates, offsets_df) for df in (skewed_df, rows)
            )
        return rows.drop(_PIECE, _CARRIED)

    @property
    def _partition(self) -> tuple[str, ...]:
        return (_PIECE, *self.keys) if self.cuts else self.keys

    def _group(self) -> Column:
        # A hash collision only splits a small group needlessly; buckets are joined on the real keys.
        return F.hash(*self.keys) if self.keys else F.lit(0)

    def _place(self, group_hash: Column) -> Column:
        return F.struct(group_hash.alias(_GROUP), *self.order)

    def _stretches(self, sample: BucketSample) -> DataFrame:
        """Collect the sampled sort keys into sorted, non-overlapping `places` arrays."""
        sort_keys_df = sample.rows.select(self._place(self._group()).alias("place"))
        sorted_keys = F.sort_array(F.collect_list("place")).alias("places")
        num_ranges = math.ceil(sample.pieces * sample.rows_per_piece / STRETCH_ROWS)
        if num_ranges == 1:
            return sort_keys_df.agg(sorted_keys)
        ranges_df = stage(sort_keys_df).repartitionByRange(num_ranges, "place")
        return (
            ranges_df.withColumn("stretch", F.spark_partition_id())
            .groupBy("stretch")
            .agg(sorted_keys)
        )

    def _with_piece(self, rows: DataFrame) -> DataFrame:
        """Add a bucket ID: sequential for split groups, and the group hash for all others.

        This is a binary search over the boundaries, unrolled to support code generation: each
        projection descends one level of the search tree and adds one bit to the bucket ID.
        """
        rows = rows.withColumns(
            {_GROUP: self._group(), _PIECE: F.when(self.is_cut(), 0)}
        )
        sort_key = self._place(F.col(_GROUP))
        bucket_id = F.col(_PIECE)
        boundaries_type = ArrayType(rows.select(sort_key).schema[0].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            tree_level = F.from_json(F.lit(json.dumps(midpoints)), boundaries_type)
            is_upper_half = F.when(
                F.get(tree_level, bucket_id) <= sort_key, 1
            ).otherwise(0)
            rows = rows.withColumn(_PIECE, bucket_id * 2 + is_upper_half)
        return rows.withColumn(_PIECE, F.coalesce(_PIECE, _GROUP)).drop(_GROUP)

    def _spread(self, bucketed_df: DataFrame) -> DataFrame:
        # Consecutive buckets go to different partitions, which adaptive execution cannot coalesce.
        return bucketed_df.repartitionById(self.tasks, _PIECE)

    def _carried_repeats(
        self, skewed_df: DataFrame, occurrences: Mapping[str, PriorOccurrences]
    ) -> DataFrame:
        """Build one carry-over row per bucket and value, with its total weight in earlier buckets.

        These rows grow with the data, so they are shuffled with their bucket instead of broadcast.
        Their `order` columns are null, so they sort before the bucket's own rows.
        """
        names_by_column = _group_counts_by_column(occurrences)
        fields = [
            (column, field)
            for column in names_by_column
            for field in (column, *names_by_column[column])
        ]
        # Unpivot to one row per column, keeping that column's value and weights and nulling the rest.
        stack_args = [
            field if column == target else "NULL"
            for target in names_by_column
            for column, field in fields
        ]
        aliases = ", ".join(field for _, field in fields)
        stack_expr = (
            f"stack({len(names_by_column)}, {', '.join(stack_args)}) AS ({aliases})"
        )
        weights_df = (
            skewed_df.selectExpr(*self._partition, stack_expr)
            .groupBy(*self._partition, *names_by_column)
            .agg(*[F.sum(name).alias(name) for name in occurrences])
        )
        # Each window partition has one row per bucket, so at most MAX_BUCKETS rows.
        preceding_window = (
            Window.partitionBy(*self.keys, *names_by_column)
            .orderBy(_PIECE)
            .rowsBetween(*_BEFORE)
        )
        carryover_df = weights_df.withColumns(
            {name: F.sum(name).over(preceding_window) for name in occurrences}
        )
        return carryover_df.dropna(how="all", subset=list(occurrences)).withColumn(
            _CARRIED, F.lit(True)
        )

    def _count_repeats(
        self, rows: DataFrame, occurrences: Mapping[str, PriorOccurrences]
    ) -> DataFrame:
        """Replace each row's weights with the totals over preceding rows with the same value."""
        for column, names in _group_counts_by_column(occurrences).items():
            keys = *self._partition, column
            # Spark compares the first sort key without reading the row, so a leading hash resolves
            # most comparisons.
            value_window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
                *self.order
            )
            preceding_window = value_window.rowsBetween(*_BEFORE)
            sums = {name: F.sum(name).over(preceding_window) for name in names}
            rows = rows.withColumns(sums).withColumns(
                {name: F.zeroifnull(name) for name in names}
            )
        return rows

    def _other_pieces(
        self, skewed_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Compute per-bucket offsets: what the group's other buckets contribute to each aggregate."""
        bucket_aggs_df = skewed_df.groupBy(*self._partition).agg(
            *[
                F.expr(f"{agg.aggregate}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            ]
        )
        # Each window partition has one row per bucket, so at most MAX_BUCKETS rows.
        group_window = Window.partitionBy(*self.keys).orderBy(_PIECE)
        offsets = []
        for name, agg in aggregates.items():
            offset = agg.over(name, group_window)
            if agg.frame == _WHOLE:
                offset -= F.zeroifnull(name)
            offsets.append(offset.alias(f"_others_{name}"))
        join_keys = [F.col(name).alias(f"_of_{name}") for name in self._partition]
        return stage(bucket_aggs_df.select(*join_keys, *offsets))

    def _measure(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, WindowAggregate],
        offsets_df: DataFrame | None = None,
    ) -> DataFrame:
        """Compute each aggregate within the row's bucket and combine it with the bucket's offset."""
        window = Window.partitionBy(*self._partition).orderBy(*self.order)
        rows = rows.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )
        if offsets_df is None:
            return rows.withColumns(
                {
                    name: agg.combine(F.col(name), F.lit(None))
                    for name, agg in aggregates.items()
                }
            )
        # Safe to broadcast: at most two buckets per boundary, and at most MAX_BUCKETS boundaries.
        join_condition = F.expr(
            " AND ".join(f"{name} <=> _of_{name}" for name in self._partition)
        )
        joined_df = rows.join(F.broadcast(offsets_df), join_condition, "left")
        return joined_df.withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_others_{name}"))
                for name, agg in aggregates.items()
            }
        ).drop(*offsets_df.columns)


def scan_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, WindowAggregate],
    **occurrences: PriorOccurrences,
) -> DataFrame:
    """Run `OrderedGroups.scan` in one call. Stage expensive inputs first: they are read repeatedly."""
    return OrderedGroups.of(rows, keys, order).scan(*steps, **occurrences)


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return scan_ordered_groups(rows, keys, order, {name: count_preceding()}).withColumn(
        name, F.col(name) + 1
    )


def with_presorted_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], block: str, sequence_col: str
) -> DataFrame:
    """Add row numbers within each group, starting at 1, without shuffling the rows.

    The input must be materialized and presorted: blocks are ordered by `block`, and `sequence_col`
    increments by one per row within a block.
    """
    blocks_df = stage(
        rows.groupBy(*keys, block).agg(
            F.count("*").alias("_rows"), F.min(sequence_col).alias("_first")
        )
    )
    cumulative_df = scan_ordered_groups(
        blocks_df, keys, [block], {"_before": sum_preceding("_rows")}
    )
    offsets_df = cumulative_df.selectExpr(
        *keys, block, "_before + 1 - _first AS _shift"
    )
    joined_df = attach(
        rows, Lookup.of(offsets_df, *keys, block), spread_by=[sequence_col]
    )
    return joined_df.select(
        *rows.columns, (F.col(sequence_col) + F.col("_shift")).alias(name)
    )
