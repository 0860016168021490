"""Versioned Parquet tables with atomic, idempotent appends and upserts.

Each write goes to its own directory, `snapshots/version=N` or `changes/version=N`, and is committed
once Spark writes its `_SUCCESS` marker. A table consists of its latest snapshot plus later change
sets. Write cost is therefore proportional to the changed rows, interrupted writes are invisible,
and writing an existing version is a no-op. Each table supports only one writer at a time. This
module never deletes data: `superseded` lists the directories that the storage owner may expire.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from earshot.operators.lookup import Lookup
from earshot.storage import files
from earshot.storage.workspace import stage

SNAPSHOTS = "snapshots"
CHANGES = "changes"
VERSION = "version"
REMOVED = "_removed"
PART = "part"
NO_VERSION = -1

# Compact a keyed table once this many change sets have accumulated since its last snapshot.
COMPACT_AFTER = 16


class _VersionedTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.names
        self.partition_by = tuple(partition_by)

    def version(self) -> int:
        """Return the latest committed version, or `NO_VERSION` if nothing has been written."""
        return max(
            next(self._finished(kind), NO_VERSION) for kind in (SNAPSHOTS, CHANGES)
        )

    def exists(self) -> bool:
        return self.version() != NO_VERSION

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows.select(*self.columns), SNAPSHOTS, version, self.partition_by)

    @abstractmethod
    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest)."""

    def compact(self) -> None:
        """Write the latest version as a standalone snapshot that any Parquet reader can load."""
        if self.exists():
            self.replace(self.read(), self.version())

    def superseded(self, oldest_needed: int | None = None) -> list[str]:
        """List directories not needed to read `oldest_needed` (default: latest) or later versions.

        A stream needs the version before its latest, and a derived table needs its source version.
        """
        snapshot_versions, _ = self._layers(oldest_needed)
        base_version = max(snapshot_versions, default=NO_VERSION)
        return [
            self._folder(kind, version)
            for kind, last in ((SNAPSHOTS, base_version - 1), (CHANGES, base_version))
            for version in sorted(self._finished(kind, last=last))
        ]

    def _folder(self, kind: str, version: int | str) -> str:
        return f"{self.path}/{kind}/{VERSION}={version}"

    def _is_finished(self, kind: str, version: int) -> bool:
        return files.exists(self.spark, f"{self._folder(kind, version)}/_SUCCESS")

    def _finished(
        self, kind: str, after: int = NO_VERSION, last: float = math.inf
    ) -> Iterator[int]:
        """Iterate over the committed versions in `(after, last]`, newest first.

        Directories are listed once; `_SUCCESS` markers are checked lazily as the caller iterates.
        """
        version_dirs = files.glob_paths(self.spark, self._folder(kind, "*"))
        suffixes = [version_dir.rpartition("=")[2] for version_dir in version_dirs]
        versions = sorted(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), reverse=True
        )
        return (v for v in versions if after < v <= last and self._is_finished(kind, v))

    def _changes_after(self, version: int, last: float = math.inf) -> list[int]:
        return sorted(self._finished(CHANGES, version, last))

    def _layers(self, version: int | None) -> tuple[list[int], list[int]]:
        """Return the snapshot version (at most one) and change set versions for `version`."""
        last = math.inf if version is None else version
        snapshot_versions = list(islice(self._finished(SNAPSHOTS, last=last), 1))
        return snapshot_versions, self._changes_after(
            max(snapshot_versions, default=NO_VERSION), last
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        target_version = self.version() + 1 if version is None else version
        if not self._is_finished(kind, target_version):
            version_dir = self._folder(kind, target_version)
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(
                version_dir, mode="overwrite", partitionBy=list(partition_by) or None
            )

    def _load(
        self, kind: str, versions: Sequence[int], *extra: StructField
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, *extra]))
        if versions:
            reader = reader.option("basePath", f"{self.path}/{kind}")
        return reader.parquet(*[self._folder(kind, version) for version in versions])


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        self._write(rows.select(*self.columns), CHANGES, version, self.partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        snapshot_versions, change_versions = self._layers(version)
        snapshot_df = self._load(SNAPSHOTS, snapshot_versions).select(*self.columns)
        if not change_versions:
            return snapshot_df
        appended_df = self._load(CHANGES, change_versions).select(*self.columns)
        return snapshot_df.union(appended_df) if snapshot_versions else appended_df

    def appended_since(self, version: int) -> DataFrame:
        return self._load(CHANGES, self._changes_after(version)).select(*self.columns)


class KeyedTable(_VersionedTable):
    """A table with one row per key, using null-safe key comparison.

    Snapshots grow as history accumulates. If `part` is given (an expression that maps each row to
    a small non-null integer), snapshots are partitioned by it so that readers can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        part: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = tuple(keys)
        self.part = part

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        if self.part is None:
            super().replace(rows, version)
        else:
            partitioned_df = rows.select(*self.columns, self.part.alias(PART)).hint(
                "rebalance", PART
            )
            self._write(partitioned_df, SNAPSHOTS, version, [PART, *self.partition_by])

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert `rows`, which must be unique by key.

        Rows whose optional boolean `REMOVED` column is true are tombstones that delete their key.
        """
        is_removed = F.col(REMOVED) if REMOVED in rows.columns else F.lit(False)
        changes_df = rows.select(*self.columns, is_removed.alias(REMOVED))
        self._write(changes_df, CHANGES, version, self.partition_by)
        _, change_versions = self._layers(None)
        if len(change_versions) >= COMPACT_AFTER:
            self.compact()

    def read(
        self, version: int | None = None, parts: Column | None = None
    ) -> DataFrame:
        """Read the table as of `version`, optionally filtered by `parts`, a predicate on `PART`."""
        snapshot_versions, change_versions = self._layers(version)
        changes_df = self._latest_changes(change_versions)
        upserts_df = changes_df.filter(~F.col(REMOVED))
        if parts is None:
            snapshot_df = self._load(SNAPSHOTS, snapshot_versions)
        else:
            snapshot_df = self._load(
                SNAPSHOTS, snapshot_versions, StructField(PART, IntegerType())
            ).filter(parts)
            upserts_df = upserts_df.withColumn(PART, self.part).filter(parts)
        snapshot_df = snapshot_df.select(*self.columns)
        upserts_df = upserts_df.select(*self.columns)
        if not change_versions:
            return snapshot_df
        return (
            self._by_keys_of(snapshot_df, changes_df, "left_anti").union(upserts_df)
            if snapshot_versions
            else upserts_df
        )

    def read_for_many_passes(self) -> DataFrame:
        """Read the latest version so that repeated scans do not shuffle the snapshot.

        The keys superseded by change sets are computed once, from the key columns only. If there
        are too many to broadcast, the merged rows are staged instead.
        """
        snapshot_versions, change_versions = self._layers(None)
        if not (snapshot_versions and change_versions):
            return self.read()
        snapshot_df = self._load(SNAPSHOTS, snapshot_versions).select(*self.columns)
        changes_df = self._latest_changes(change_versions)
        changed_keys_df = self._by_keys_of(
            snapshot_df.select(*self.keys), changes_df, "left_semi"
        )
        changed_keys_lookup = Lookup.of(changed_keys_df, *self.keys)
        if not changed_keys_lookup.fits_broadcast():
            return stage(self.read())
        upserts_df = changes_df.filter(~F.col(REMOVED)).select(*self.columns)
        return self._by_keys_of(
            snapshot_df, F.broadcast(changed_keys_lookup.rows), "left_anti"
        ).union(upserts_df)

    def parts_of(self, rows: DataFrame) -> Column:
        """Build a predicate for `read` that selects the partitions that `rows` map to."""
        return F.col(PART).isin(
            [part for (part,) in rows.select(self.part).distinct().collect()]
        )

    def read_keys(
        self, keys: DataFrame, version: int | None = None, parts: Column | None = None
    ) -> DataFrame:
        """Read only the rows matching `keys`. A small key set avoids shuffling the table."""
        return self._by_keys_of(self.read(version, parts), keys, "left_semi")

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows at `version` and the current rows for keys merged after `version`."""
        changes_df = self._latest_changes(self._changes_after(version))
        return self.read_keys(changes_df, version), changes_df.filter(
            ~F.col(REMOVED)
        ).select(*self.columns)

    def unchanged_since(self, version: int) -> DataFrame:
        """Return the rows at `version` whose keys have not been merged since."""
        changes_df = self._latest_changes(self._changes_after(version))
        return self._by_keys_of(self.read(version), changes_df, "left_anti")

    def replaced_since(self, version: int) -> bool:
        """Check for a full overwrite after `version`, which `changes_since` does not detect."""
        snapshot_versions = self._finished(SNAPSHOTS, after=version)
        return not all(self._is_finished(CHANGES, v) for v in snapshot_versions)

    def _latest_changes(self, versions: Sequence[int]) -> DataFrame:
        metadata_fields = StructField(REMOVED, BooleanType()), StructField(
            VERSION, LongType()
        )
        changes_df = self._load(CHANGES, versions, *metadata_fields)
        if len(versions) < 2:
            return changes_df
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
        return changes_df.withColumn("_age", F.row_number().over(newest_first)).filter(
            "_age = 1"
        )

    def _by_keys_of(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.selectExpr(*[f"{key} AS _key_{key}" for key in self.keys])
        join_condition = reduce(
            and_, [F.expr(f"{key} <=> _key_{key}") for key in self.keys]
        )
        return rows.join(keys_df, join_condition, how)
