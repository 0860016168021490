"""Refresh a feature table from new exports and catalog fetches, keeping its encodings stable."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.features.table import (
    CALENDAR_FEATURES,
    FEATURE_TABLE_COLUMNS,
    OS_INDEX_COLUMN,
    Encoder,
    build_features,
)
from earshot.incremental import merges
from earshot.schemas import FLAGS, PLAY_ID
from earshot.session import run_concurrently
from earshot.sources.catalogs import CATALOG_KINDS, flatten_catalog
from earshot.storage.tables import KeyedTable
from earshot.storage.workspace import staging_scope

FEATURE_VALUE_COLUMNS = FEATURE_TABLE_COLUMNS[1:]

_FEATURE_COLUMN_TYPES = (
    dict.fromkeys(FEATURE_TABLE_COLUMNS, "bigint")
    | dict.fromkeys(["target", *CALENDAR_FEATURES, OS_INDEX_COLUMN], "int")
    | dict.fromkeys(["is_test", *FLAGS], "boolean")
    | {"ts_diff": "double"}
)


class FeatureStore:
    """Stores the play log, both catalogs, the encodings and the derived features in one folder.

    Every step is idempotent, so an interrupted `start` or `refresh` can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.log = merges.play_log(spark, f"{folder}/play_log")
        self.catalogs = [
            merges.get_catalog_table(spark, folder, kind) for kind in CATALOG_KINDS
        ]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _FEATURE_COLUMN_TYPES.items()
        )
        self.features = KeyedTable(spark, f"{folder}/features", schema, [PLAY_ID])

    @staging_scope()
    def start(self, plays: DataFrame, *documents: DataFrame) -> None:
        """Write version 0 of every table from plays and nested documents, unless it exists."""
        initial_loads = zip(
            [self.log, *self.catalogs], [plays, *documents], strict=True
        )
        run_concurrently(
            self.spark, [partial(table.replace, df, 0) for table, df in initial_loads]
        )
        if not self.features.exists():
            self.features.replace(self._computed(keep_codes=False), 0)

    @staging_scope()
    def refresh(self, export: DataFrame, fetched_files: DataFrame) -> None:
        """Merge an export and fetched catalog files, then upsert new or changed feature rows.

        All rows are recomputed, because a catalog document affects every play of its title and a
        late-arriving play affects all later plays of the same user.
        """
        steps = [partial(merges.merge_export, self.log, export)] + [
            partial(
                merges.merge_fetch,
                table,
                kind,
                fetched_files,
                f"{self.folder}/unusable_{kind.name}s",
            )
            for table, kind in zip(self.catalogs, CATALOG_KINDS)
        ]
        run_concurrently(self.spark, steps)
        values_struct = f"struct({', '.join(FEATURE_VALUE_COLUMNS)})"
        stored_df = self.features.read().selectExpr(
            PLAY_ID, f"{values_struct} AS stored"
        )
        joined_df = self._computed(keep_codes=True).join(stored_df, PLAY_ID, "left")
        self.features.merge(joined_df.filter(f"NOT stored <=> {values_struct}"))

    def encoder(self) -> Encoder:
        return Encoder.load(self.spark, f"{self.folder}/encoder")

    def _computed(self, keep_codes: bool) -> DataFrame:
        flat_catalogs = [
            flatten_catalog(table.read(), kind)
            for table, kind in zip(self.catalogs, CATALOG_KINDS)
        ]
        plays = self.log.read_for_many_passes()
        features = build_features(
            plays, *flat_catalogs, f"{self.folder}/encoder", keep_codes
        )
        return features.rows.select(*FEATURE_TABLE_COLUMNS)
