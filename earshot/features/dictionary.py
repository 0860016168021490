"""Ordinal encoding of categorical columns.

Each column's values are numbered from 1 in order of first appearance by play id. Null and unseen
values are encoded as 0. The dictionary is stored as a table and never collected in full, because
the cardinality of titles, listeners and addresses grows with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from earshot.features.context import add_local_time
from earshot.features.enrichment import Catalogs
from earshot.functions.literals import string_array_literal
from earshot.operators.balance import WEIGHT
from earshot.operators.lookup import Lookup, attach, attach_related, estimate_row_bytes
from earshot.operators.one_hot import FEW_VALUES
from earshot.operators.ordered import with_row_number
from earshot.operators.reshape import unpivot_as_strings, union_all
from earshot.schemas import (
    ALBUM,
    ARTIST,
    EPISODE,
    PLAY_CATEGORIES,
    PLAY_ID,
    SHOW,
    TRACK,
)
from earshot.session import run_concurrently
from earshot.storage.tables import AppendTable
from earshot.storage.workspace import stage

CATALOG_CATEGORIES = (
    "album_type",
    "release_date_precision",
    "explicit",
    "is_local",
    "is_playable",
    "type",
    "language",
    "show_media_type",
)
ALL_CATEGORIES = (*PLAY_CATEGORIES, *CATALOG_CATEGORIES, "time_of_day")

_CONTENT_CATEGORIES = (TRACK, ARTIST, ALBUM, EPISODE, SHOW)
_SCHEMA = (
    "column_name string, value string, code bigint, first_obs_id bigint, plays bigint"
)


def code_column(column: str) -> str:
    return f"int_{column}"


@dataclass(frozen=True)
class PlayTotals:
    """Plays pre-aggregated by content and, separately, by context (listener, location and time).

    Each row holds its `first_obs_id` and its `plays` count. Dictionaries, lookup key combinations
    and hot keys are all derived from these two much smaller tables, so together they need only two
    scans of the plays.
    """

    by_content: DataFrame
    by_context: DataFrame

    @classmethod
    def of(cls, plays: DataFrame, columns: Sequence[str]) -> "PlayTotals":
        def aggregate_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            aggs = F.min(PLAY_ID).alias("first_obs_id"), F.count("*").alias("plays")
            return stage(df.groupBy(*dict.fromkeys(keys)).agg(*aggs))

        _, content_cols, context_cols = _split_columns_by_source(columns)
        context_df = add_local_time(plays) if "time_of_day" in context_cols else plays
        tasks = partial(aggregate_by, plays, [TRACK, EPISODE, *content_cols]), partial(
            aggregate_by, context_df, context_cols
        )
        return cls(*run_concurrently(plays.sparkSession, tasks))


def _split_columns_by_source(
    columns: Sequence[str],
) -> tuple[list[str], list[str], list[str]]:
    """Split `columns` into catalog columns, content columns and the remaining context columns."""
    catalog_cols = [name for name in columns if name in CATALOG_CATEGORIES]
    content_cols = [name for name in columns if name in _CONTENT_CATEGORIES]
    return (
        catalog_cols,
        content_cols,
        [name for name in columns if name not in catalog_cols + content_cols],
    )


def aggregate_category_values(
    plays: DataFrame | PlayTotals,
    columns: Sequence[str],
    catalogs: Catalogs | None = None,
) -> DataFrame:
    """Return one row per `column_name` and non-null `value`, with `first_obs_id` and `plays`."""
    totals = plays if isinstance(plays, PlayTotals) else PlayTotals.of(plays, columns)
    catalog_cols, content_cols, context_cols = _split_columns_by_source(columns)
    by_content = totals.by_content
    if catalog_cols:
        by_content = catalogs.enrich_totals(by_content, spread_by=["first_obs_id"])
    sources = [
        (by_content, [*content_cols, *catalog_cols]),
        (totals.by_context, context_cols),
    ]
    unpivoted_dfs = [
        unpivot_as_strings(df, names, ["first_obs_id", "plays"])
        for df, names in sources
        if names
    ]
    return (
        union_all(unpivoted_dfs)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.min("first_obs_id").alias("first_obs_id"), F.sum("plays").alias("plays"))
    )


class CategoryDictionary:
    """Persisted value-to-code mappings for any number of columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, _SCHEMA)

    def fit(self, category_values: DataFrame) -> None:
        """Assign codes to the output of `aggregate_category_values`, overwriting saved codes."""
        self.table.replace(_assign_codes(category_values))

    def extend(self, category_values: DataFrame) -> None:
        """Append unseen `category_values`, continuing from each column's highest code."""
        existing_entries = self.table.read()
        new_entries = _assign_codes(
            category_values.join(
                existing_entries, ["column_name", "value"], "left_anti"
            )
        )
        last_codes = existing_entries.groupBy("column_name").agg(
            F.max("code").alias("last_code")
        )
        # Safe to broadcast: one row per encoded column.
        with_offsets = new_entries.join(F.broadcast(last_codes), "column_name", "left")
        self.table.append(
            with_offsets.withColumn("code", F.expr("code + zeroifnull(last_code)"))
        )

    def codes(self) -> "CategoryCodes":
        return CategoryCodes(self.table.read())


def _assign_codes(category_values: DataFrame) -> DataFrame:
    return with_row_number(
        stage(category_values), "code", ["column_name"], ["first_obs_id"]
    )


class CategoryCodes:
    """A snapshot of a dictionary, used to encode plays.

    Low-cardinality columns (at most `FEW_VALUES` values) are encoded with an expression, and all
    others with a lookup join.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @cached_property
    def _columns(self) -> dict[str, Row]:
        """Per-column stats: `size` in bytes and, if low-cardinality, `values` in code order."""
        first_entries_sql = f"sort_array(collect_list(IF(code <= {FEW_VALUES}, struct(code, value), NULL)))"
        stats_df = self.entries.groupBy("column_name").agg(
            F.sum(estimate_row_bytes(self.entries.select("value", "code"))).alias(
                "size"
            ),
            F.expr(
                f"IF(max(code) > {FEW_VALUES}, NULL, {first_entries_sql}.value) AS values"
            ),
        )
        return {row.column_name: row for row in stats_df.collect()}

    def encode(
        self,
        plays: DataFrame,
        columns: Sequence[str],
        catalogs: Catalogs | None = None,
        source: DataFrame | PlayTotals | None = None,
    ) -> DataFrame:
        """Add `int_<column>` for each column.

        `source` is either a DataFrame, as in `attach_related`, or precomputed `PlayTotals`.

        Regardless of dictionary size, the plays are shuffled at most twice: once by context and
        once by content. If `catalogs` is given, the plays are also enriched. Catalog columns are
        encoded once per document, so only their codes are joined to the plays.
        """
        if isinstance(source, PlayTotals):
            content_source = source.by_content.withColumnRenamed("plays", WEIGHT)
            context_source = source.by_context.withColumnRenamed("plays", WEIGHT)
        else:
            content_source = context_source = plays if source is None else source
        _, content_cols, context_cols = _split_columns_by_source(columns)
        play_cols = content_cols + context_cols
        content_lookups = self._lookups(content_cols)
        join_fn = partial(attach_related, spread_by=[PLAY_ID])
        joined = join_fn(plays, *self._lookups(context_cols), source=context_source)
        if catalogs is None:
            joined = join_fn(joined, *content_lookups, source=content_source)
        else:
            encoded_catalogs = Catalogs(
                self._coded(catalogs.tracks), self._coded(catalogs.episodes)
            )
            joined = encoded_catalogs.enrich(
                joined, *content_lookups, source=content_source
            )
        return joined.withColumns(self._expressions(play_cols)).fillna(
            0, list(map(code_column, columns))
        )

    def _coded(self, catalog: Lookup) -> Lookup:
        """Replace the catalog's categorical columns with their codes.

        A code is no larger than its value, so the catalog's size estimate remains valid.
        """
        names = [name for name in catalog.rows.columns if name in CATALOG_CATEGORIES]
        joined = attach(catalog.rows, *self._lookups(names), spread_by=catalog.keys)
        return replace(
            catalog, rows=joined.withColumns(self._expressions(names)).drop(*names)
        )

    def _few_values(self, name: str) -> list[str] | None:
        return self._columns[name].values if name in self._columns else []

    def _lookups(self, names: Sequence[str]) -> list[Lookup]:
        """Build lookup tables for the high-cardinality columns in `names`."""

        def build_lookup(name: str) -> Lookup:
            entries = self.entries.filter(F.col("column_name") == name)
            codes = entries.selectExpr(
                f"value AS {name}", f"code AS {code_column(name)}"
            )
            return Lookup(codes, (name,), self._columns[name].size)

        return [build_lookup(name) for name in names if self._few_values(name) is None]

    def _expressions(self, names: Sequence[str]) -> dict[str, Column]:
        """Build encoding expressions for the low-cardinality columns in `names`."""
        return {
            code_column(name): F.array_position(
                string_array_literal(values), F.expr(f"string({name})")
            )
            for name in names
            if (values := self._few_values(name)) is not None
        }
