"""Queries for the feature table, its components and the splits, all over both logs combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.features import context, history, point_in_time
from earshot.features.dictionary import (
    ALL_CATEGORIES,
    CATALOG_CATEGORIES,
    CategoryCodes,
    CategoryDictionary,
    PlayTotals,
    aggregate_category_values,
    code_column,
)
from earshot.features.enrichment import URI_JOIN_KEY, Catalogs
from earshot.features.holdout import add_split
from earshot.features.skip_history import SKIP_HISTORY_FEATURES, add_skip_history
from earshot.features.table import build_features, fit_os_encoder
from earshot.model.inputs import Examples
from earshot.reports import splits
from earshot.schemas import PLAY_ID
from earshot.session import run_concurrently
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.stored import read_all_plays
from earshot.storage.workspace import new_staging_path, staging_scope

ENRICHED_COLUMNS = (
    "track_file",
    "episode_file",
    "duration_ms",
    "explicit",
    "disc_number",
    "track_number",
    "popularity",
    "is_local",
    "album_name",
    "album_type",
    "album_album_type",
    "album_total_tracks",
    "album_release_date",
    "type",
    "language",
    "release_date_precision",
    "is_playable",
    "show_name",
    "show_publisher",
    "show_media_type",
)


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with track and episode fields, joining on title."""
    catalogs = Catalogs.of(*read_stored_catalogs(spark, data_dir), ENRICHED_COLUMNS)
    return catalogs.enrich(read_all_plays(spark, data_dir)).select(
        PLAY_ID, *ENRICHED_COLUMNS
    )


def enrich_plays_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with catalog fields, joining on URI to disambiguate duplicate titles."""
    catalog_dfs = read_stored_catalogs(spark, data_dir, URI_JOIN_KEY.field)
    catalogs = Catalogs.of(*catalog_dfs, ENRICHED_COLUMNS, URI_JOIN_KEY)
    return catalogs.enrich(read_all_plays(spark, data_dir)).select(
        PLAY_ID, *ENRICHED_COLUMNS
    )


def local_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time features for each play in the user's local time."""
    local_time_df = context.add_local_time(read_all_plays(spark, data_dir))
    return local_time_df.select(
        PLAY_ID, "local_ts", "hour", "day_of_week", "is_weekend", "time_of_day"
    )


def platform_os_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each play's operating system, with element names in the column metadata."""
    plays_df = read_all_plays(spark, data_dir)
    os_encoder = fit_os_encoder(plays_df)
    indexed_df = os_encoder.encode(
        context.add_platform_os(plays_df), spread_by=[PLAY_ID]
    )
    return os_encoder.to_array(indexed_df).select(
        PLAY_ID,
        "platform_os",
        os_encoder.label().alias("hot_column"),
        F.col(os_encoder.array_name).alias(
            os_encoder.array_name, metadata={"names": os_encoder.names}
        ),
    )


def user_daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's plays by local daypart: morning, noon, afternoon and night."""
    return context.build_daypart_profile(read_all_plays(spark, data_dir))


def user_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays in long format for charts: one row per user and daypart, including zeros."""
    return context.count_plays_by_daypart(read_all_plays(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize plays, returning the gap since the last play and session ID, position and length."""
    sessions_df = history.add_sessions(read_all_plays(spark, data_dir))
    return sessions_df.select(PLAY_ID, *history.SESSION_COLUMNS)


def repetition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each play, count the user's prior plays of the same title and of the same artist."""
    repeat_counts_df = history.add_repeat_counts(read_all_plays(spark, data_dir))
    return repeat_counts_df.select(PLAY_ID, *history.REPEAT_COUNTS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's listening habits and recent activity as of each play."""
    return point_in_time.compute_point_in_time_features(read_all_plays(spark, data_dir))


def skip_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's skip history before each play, using only labels from the train split."""
    split_df = add_split(context.add_labels(read_all_plays(spark, data_dir)))
    return add_skip_history(split_df).select(PLAY_ID, *SKIP_HISTORY_FEATURES)


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign codes to each categorical column's values by first appearance, and save them."""
    catalogs = Catalogs.of(*read_stored_catalogs(spark, data_dir), CATALOG_CATEGORIES)
    totals = PlayTotals.of(read_all_plays(spark, data_dir), ALL_CATEGORIES)
    return _fit_category_codes(spark, totals, catalogs, output_dir).entries


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dictionary-encode every categorical column of each play."""
    plays_df = read_all_plays(spark, data_dir)
    tasks = (
        lambda: Catalogs.of(*read_stored_catalogs(spark, data_dir), CATALOG_CATEGORIES),
        lambda: PlayTotals.of(plays_df, ALL_CATEGORIES),
    )
    catalogs, totals = run_concurrently(spark, tasks)
    encoded_df = _fit_category_codes(spark, totals, catalogs, output_dir).encode(
        context.add_local_time(plays_df), ALL_CATEGORIES, catalogs, totals
    )
    return encoded_df.select(PLAY_ID, *map(code_column, ALL_CATEGORIES))


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table, with one model-ready row per play."""
    output_dir = output_dir or new_staging_path(spark, "features")
    with staging_scope():
        features = build_features(
            *_read_inputs(spark, data_dir), f"{output_dir}/encoder"
        )
        return features.write(f"{output_dir}/features")


def model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each play's split, label and model input vector, with feature names in the metadata."""
    output_dir = output_dir or new_staging_path(spark, "matrix")
    return Examples.build(
        *_read_inputs(spark, data_dir), f"{output_dir}/encoder"
    ).matrix()


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's split and target, using the last 10% of labeled plays for validation."""
    labeled_df = context.add_labels(read_all_plays(spark, data_dir))
    return add_split(labeled_df).select(PLAY_ID, "split", "target")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's size, class balance, ID and time ranges, and unseen user count."""
    return splits.split_summary(read_all_plays(spark, data_dir))


def feature_summary_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact median of each numeric feature by split."""
    return splits.feature_summary(
        splits.unpivot_features(*_read_inputs(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift (PSI) from the train split, to decide when to refit."""
    return splits.feature_drift(splits.unpivot_features(*_read_inputs(spark, data_dir)))


def roc_auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each numeric feature as a standalone skip predictor."""
    return splits.feature_auc(splits.unpivot_features(*_read_inputs(spark, data_dir)))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_all_plays(spark, data_dir), *read_stored_catalogs(spark, data_dir)]


def _fit_category_codes(
    spark: SparkSession, totals: PlayTotals, catalogs: Catalogs, output_dir: str | None
) -> CategoryCodes:
    dictionary = CategoryDictionary(
        spark, f"{output_dir or new_staging_path(spark, 'codes')}/dictionary"
    )
    dictionary.fit(aggregate_category_values(totals, ALL_CATEGORIES, catalogs))
    return dictionary.codes()
