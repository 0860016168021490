"""Incremental updates of stored tables from the play export and the fetched catalog files.

Each query writes its initial tables as version 0, unless they already exist in `output_dir`, then
applies the update. Queries are idempotent: a rerun on the same directory leaves the data unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.features.context import add_platform_os
from earshot.features.dictionary import (
    CategoryDictionary,
    PlayTotals,
    aggregate_category_values,
    code_column,
)
from earshot.features.table import ONE_HOT_FEATURE, Encoder
from earshot.incremental import merges
from earshot.incremental.derived import (
    ArtistTotals,
    DailyRollup,
    DerivedTable,
    SequenceFeatures,
)
from earshot.jobs.refresh import FEATURE_VALUE_COLUMNS, FeatureStore
from earshot.operators.reshape import union_all
from earshot.schemas import PLAY_CATEGORIES, PLAY_COLUMNS, PLAY_ID
from earshot.session import run_concurrently
from earshot.sources.catalogs import (
    CATALOG_KINDS,
    CatalogKind,
    mark_first_per_name,
    read_stored_documents,
)
from earshot.sources.stored import (
    read_all_plays,
    read_feed,
    read_table,
    read_training_plays,
)
from earshot.storage.workspace import new_staging_path, stage

START = 0
WATCHED_FIELDS = ("name", "duration_ms", "explicit", "popularity")


def upsert_play_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the play log by id and return every play with its change type."""
    play_log = merges.play_log(
        spark, f"{output_dir or new_staging_path(spark, 'upsert')}/play_log"
    )
    play_log.replace(read_all_plays(spark, data_dir), START)
    merges.merge_export(play_log, read_feed(spark, data_dir))
    return merges.read_all_rows_with_change_type(play_log, START, PLAY_COLUMNS)


def upsert_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched files into both catalogs and return every document with its change type."""
    output_dir = output_dir or new_staging_path(spark, "upsert")
    catalog_files = read_table(spark, data_dir, "catalog_files")

    def upsert_catalog(kind: CatalogKind) -> DataFrame:
        catalog = merges.get_catalog_table(spark, output_dir, kind)
        catalog.replace(read_stored_documents(spark, data_dir, kind), START)
        merges.merge_fetch(
            catalog, kind, catalog_files, f"{output_dir}/unusable_{kind.name}_files"
        )
        tracked_columns = [name for name in WATCHED_FIELDS if name in catalog.columns]
        documents = merges.read_all_rows_with_change_type(
            catalog, START, tracked_columns
        )
        return documents.select(
            F.lit(kind.name).alias("kind"), "file_name", *tracked_columns, "change"
        )

    all_documents = union_all(
        run_concurrently(
            spark, [partial(upsert_catalog, kind) for kind in CATALOG_KINDS]
        )
    )
    return mark_first_per_name(stage(all_documents))


def incremental_artist_skip_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the export to the per-artist totals and return them with their previous values."""
    plays = read_training_plays(spark, data_dir)
    totals = _run_incremental_update(
        ArtistTotals, plays, data_dir, output_dir, "artist_totals"
    ).table
    previous_totals = totals.read(START).selectExpr(
        "artist", "plays AS plays_before", "skips AS skips_before"
    )
    return (
        totals.read()
        .join(previous_totals, "artist", "left")
        .fillna(0, ["plays_before", "skips_before"])
    )


def daily_skip_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the daily rollup after applying the export, rewriting only the affected days."""
    plays = read_training_plays(spark, data_dir)
    return _run_incremental_update(
        DailyRollup, plays, data_dir, output_dir, "daily_rollup"
    ).table.read()


def incremental_sequence_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored session and repetition features, and return the rows that changed."""
    plays = read_all_plays(spark, data_dir)
    features = _run_incremental_update(
        SequenceFeatures, plays, data_dir, output_dir, "sequence_features"
    )
    upserted_rows = merges.read_upserted_rows(features.table, START, features.values)
    return upserted_rows.filter("change != 'kept'").select(
        PLAY_ID, "change", *features.values
    )


def extend_category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the next available codes to the export's new values, preserving existing codes."""
    dictionary = CategoryDictionary(
        spark, f"{output_dir or new_staging_path(spark, 'codes')}/dictionary"
    )
    if not dictionary.table.exists():
        dictionary.fit(
            aggregate_category_values(read_all_plays(spark, data_dir), PLAY_CATEGORIES)
        )
    dictionary.extend(
        aggregate_category_values(read_feed(spark, data_dir), PLAY_CATEGORIES)
    )
    existing_codes = dictionary.table.read(START)
    new_codes = dictionary.table.appended_since(START)
    columns = "column_name", "value", "code"
    return existing_codes.selectExpr(*columns, "false AS is_new").union(
        new_codes.selectExpr(*columns, "true")
    )


def encode_new_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the export with an encoder fitted on the logs and count unseen values per play."""
    totals = PlayTotals.of(read_all_plays(spark, data_dir), PLAY_CATEGORIES)
    encoder_path = f"{output_dir or new_staging_path(spark, 'codes')}/encoder"
    Encoder.fit(
        totals.by_context,
        aggregate_category_values(totals, PLAY_CATEGORIES),
        encoder_path,
    )
    encoder = Encoder.load(spark, encoder_path)
    new_plays = read_feed(spark, data_dir).select(PLAY_ID, *PLAY_CATEGORIES).distinct()
    encoded = add_platform_os(encoder.codes.encode(new_plays, PLAY_CATEGORIES))
    encoded = encoder.systems.to_array(
        encoder.systems.encode(encoded, spread_by=[PLAY_ID])
    )
    unseen_flags = [
        f"int({name} IS NOT NULL AND {code_column(name)} = 0)"
        for name in PLAY_CATEGORIES
    ]
    return encoded.selectExpr(
        PLAY_ID,
        *map(code_column, PLAY_CATEGORIES),
        f"{' + '.join(unseen_flags)} AS unseen_values",
        ONE_HOT_FEATURE,
    )


def refresh_features_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the feature table from the export and fetched files, preserving category codes."""
    store = FeatureStore(spark, output_dir or new_staging_path(spark, "refresh"))
    documents = [read_stored_documents(spark, data_dir, kind) for kind in CATALOG_KINDS]
    store.start(read_all_plays(spark, data_dir), *documents)
    store.refresh(
        read_feed(spark, data_dir), read_table(spark, data_dir, "catalog_files")
    )
    features = merges.read_all_rows_with_change_type(
        store.features, START, FEATURE_VALUE_COLUMNS
    )
    return store.encoder().systems.to_array(features)


def _run_incremental_update[Table: DerivedTable](
    table_cls: type[Table],
    plays: DataFrame,
    data_dir: str,
    output_dir: str | None,
    name: str,
) -> Table:
    """Write `plays` to a log and build a derived table, then merge the export and refresh it."""
    spark = plays.sparkSession
    output_dir = output_dir or new_staging_path(spark, name)
    play_log = merges.play_log(
        spark, f"{output_dir}/{name}_log", table_cls.log_columns, table_cls.log_part()
    )
    derived_table = table_cls(play_log, f"{output_dir}/{name}")
    play_log.replace(plays, START)
    derived_table.refresh()
    merges.merge_export(play_log, read_feed(spark, data_dir))
    derived_table.refresh()
    return derived_table
