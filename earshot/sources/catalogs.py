"""Track and episode catalogs, stored as one semi-structured JSON document per file."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from earshot import schemas
from earshot.functions.parsing import STRICT_JSON_OPTIONS, is_json_object
from earshot.operators.balance import repartition_small_scan
from earshot.operators.reshape import evaluate_once, flatten, prune_schema
from earshot.session import run_concurrently
from earshot.sources.folders import read_whole_files
from earshot.sources.sinks import write_table
from earshot.sources.stored import conform_to_schema, table_path
from earshot.storage.workspace import stage, staging_scope

OTHER_KIND = "other"


@dataclass(frozen=True)
class CatalogKind:
    """A catalog's file name prefix, document schema and the flattened fields to keep."""

    name: str
    file_prefix: str
    document: StructType
    fields: tuple[str, ...]

    def has_file(self) -> Column:
        return F.col("file_name").startswith(self.file_prefix)

    @property
    def stored_schema(self) -> StructType:
        return StructType([StructField("file_name", schemas.TEXT), *self.document])


TRACKS = CatalogKind(
    "track",
    "api_track",
    schemas.TRACK_DOCUMENT_SCHEMA,
    (
        "duration_ms",
        "disc_number",
        "track_number",
        "popularity",
        "explicit",
        "is_local",
        "available_markets",
        "album_name",
        "album_type",
        "album_album_type",
        "album_total_tracks",
        "album_release_date",
        "album_release_date_precision",
        "album_available_markets",
    ),
)
EPISODES = CatalogKind(
    "episode",
    "api_episode",
    schemas.EPISODE_DOCUMENT_SCHEMA,
    (
        "type",
        "language",
        "languages",
        "release_date",
        "release_date_precision",
        "duration_ms",
        "explicit",
        "is_externally_hosted",
        "is_playable",
        "show_name",
        "show_publisher",
        "show_type",
        "show_media_type",
        "show_total_episodes",
        "show_explicit",
        "show_is_externally_hosted",
        "show_languages",
        "show_available_markets",
    ),
)
CATALOG_KINDS = (TRACKS, EPISODES)


def infer_file_kind(kinds: Sequence[CatalogKind] = CATALOG_KINDS) -> Column:
    return F.coalesce(
        *[F.when(kind.has_file(), kind.name) for kind in kinds], F.lit(OTHER_KIND)
    )


def read_catalog_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read `file_name` and `body` from a DataFrame with those columns or from a directory."""
    if isinstance(source, DataFrame):
        return conform_to_schema(
            source, schemas.CATALOG_FILE_SCHEMA, "the table of catalog files"
        )
    return read_whole_files(spark, str(source))


def read_stored_documents(
    spark: SparkSession, data_dir: str, kind: CatalogKind
) -> DataFrame:
    """Read the nested table `<kind>_docs`. Schema fields missing from the data are null."""
    return spark.read.schema(kind.stored_schema).parquet(
        table_path(data_dir, f"{kind.name}_docs")
    )


def read_stored_catalogs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> list[DataFrame]:
    """Read and flatten the stored tracks and episodes. See `flatten_catalog` for `extra_columns`."""
    nested_dfs = [
        read_stored_documents(spark, data_dir, kind) for kind in CATALOG_KINDS
    ]
    return [
        flatten_catalog(documents, kind, *extra_columns)
        for documents, kind in zip(nested_dfs, CATALOG_KINDS)
    ]


def flatten_catalog(
    documents: DataFrame, kind: CatalogKind, *extra_columns: str
) -> DataFrame:
    """Flatten documents, dropping IDs, links, descriptions and images not in `extra_columns`."""
    return flatten(documents).select("file_name", "name", *kind.fields, *extra_columns)


def parse_bodies(files: DataFrame, schema: StructType | str) -> DataFrame:
    """Add `readable` and the fields of `schema`, which are null for an unreadable body."""
    document = F.when(
        F.col("readable"), F.from_json("body", schema, STRICT_JSON_OPTIONS)
    )
    return _with_readable_flag(files).select("*", F.inline(F.array(document)))


def _with_readable_flag(files: DataFrame) -> DataFrame:
    return files.withColumn("readable", evaluate_once(is_json_object("body")))


def parse_documents(files: DataFrame, kind: CatalogKind) -> DataFrame:
    """Parse the readable files of the given kind into nested documents."""
    parsed = parse_bodies(
        repartition_small_scan(files).filter(kind.has_file()), kind.document
    )
    return parsed.filter("readable").select(*kind.stored_schema.names)


@staging_scope()
def load_catalog(
    spark: SparkSession, source: DataFrame | str, kind: CatalogKind, output_dir: str
) -> DataFrame:
    """Write the flat table `<kind>_catalog` and quarantine malformed files in `unreadable_<kind>s`.

    Each file is read once, and only the fields needed by the flat table are parsed.
    """
    files = repartition_small_scan(read_catalog_files(spark, source)).filter(
        kind.has_file()
    )
    documents = parse_bodies(files, prune_schema(kind.document, ["name", *kind.fields]))
    parsed = stage(documents.withColumn("body", F.expr("IF(readable, NULL, body)")))
    catalog = flatten_catalog(parsed.filter("readable"), kind)
    unreadable = parsed.filter("NOT readable").select("file_name", "body")
    writes = (
        lambda: write_table(catalog, f"{output_dir}/{kind.name}_catalog"),
        lambda: write_table(unreadable, f"{output_dir}/unreadable_{kind.name}s"),
    )
    return run_concurrently(spark, writes)[0]


def mark_first_per_name(documents: DataFrame) -> DataFrame:
    """Add `is_first`, which is true for the lowest file name per `kind` and non-null `name`."""
    first_files = (
        documents.filter("name IS NOT NULL")
        .groupBy("kind", "name")
        .agg(F.min("file_name").alias("file_name"), F.lit(True).alias("is_first"))
        .drop("name")
    )
    # File names are unique, so this join is not skewed even when a title is very common.
    return documents.join(first_files, ["kind", "file_name"], "left").fillna(
        False, "is_first"
    )


def audit_files(
    files: DataFrame, kinds: Sequence[CatalogKind] = CATALOG_KINDS
) -> DataFrame:
    """Return each file's `kind` and `status`: ignored, unreadable, nameless, shadowed or used."""
    parsed = parse_bodies(
        repartition_small_scan(files).withColumn("kind", infer_file_kind(kinds)),
        "name string",
    )
    return mark_first_per_name(stage(parsed.drop("body"))).selectExpr(
        "file_name",
        "kind",
        f"""CASE
            WHEN kind = '{OTHER_KIND}' THEN 'ignored'
            WHEN NOT readable THEN 'unreadable'
            WHEN name IS NULL THEN 'nameless'
            WHEN NOT is_first THEN 'shadowed'
            ELSE 'used'
        END AS status""",
    )


def field_coverage(
    files: DataFrame, kinds: Sequence[CatalogKind] = CATALOG_KINDS
) -> DataFrame:
    """Count documents where a field is `present` and non-null (`filled`), per `kind` and `path`.

    Paths use dot notation. No schema is assumed and objects are traversed to any depth, which no
    column expression can do in one pass. Each task therefore parses its own documents once and
    counts their paths.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    # Defined locally so that it is pickled by value and executors do not need the package.
    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present_counts, filled_counts = Counter(), Counter()
            for kind, body in zip(batch["kind"].to_pylist(), batch["body"].to_pylist()):
                try:
                    document = json.loads(body, parse_constant=reject_constant)
                except (ValueError, TypeError, RecursionError):
                    continue
                if not isinstance(document, dict):
                    continue
                has_value = {(kind, None): True}
                queue = [("", document)]
                for prefix, obj in queue:
                    for key, value in obj.items():
                        path = prefix + key.encode(errors="replace").decode()
                        if isinstance(value, dict):
                            queue.append((f"{path}.", value))
                        elif not has_value.get((kind, path)):
                            has_value[kind, path] = value is not None
                present_counts.update(has_value.keys())
                filled_counts.update(
                    key for key, is_filled in has_value.items() if is_filled
                )
            if present_counts:
                columns = zip(
                    *[
                        (*key, n, filled_counts[key])
                        for key, n in present_counts.items()
                    ]
                )
                types = pa.string(), pa.string(), pa.int64(), pa.int64()
                yield pa.record_batch(
                    list(map(pa.array, columns, types)),
                    ["kind", "path", "present", "filled"],
                )

    documents = repartition_small_scan(files).select(
        infer_file_kind(kinds).alias("kind"), "body"
    )
    documents = documents.filter(F.col("kind") != OTHER_KIND)
    counts = stage(
        documents.mapInArrow(
            count_paths, "kind string, path string, present long, filled long"
        )
        .groupBy("kind", "path")
        .agg(F.sum("present").alias("present"), F.sum("filled").alias("filled"))
    )
    # A null path represents the document root, so the broadcast side has one row per kind.
    totals = counts.filter("path IS NULL").selectExpr("kind", "present AS documents")
    return (
        counts.filter("path IS NOT NULL")
        .join(F.broadcast(totals), "kind")
        .selectExpr("kind", "path", "present", "filled", "filled / documents AS share")
    )
