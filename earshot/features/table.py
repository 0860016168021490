"""Build the feature table of model inputs per play. Only the label columns use the outcome."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.features.context import (
    DAYPART_COUNTS,
    add_context,
    add_labels,
    add_platform_os,
)
from earshot.features.dictionary import (
    CATALOG_CATEGORIES,
    CategoryCodes,
    CategoryDictionary,
    PlayTotals,
    aggregate_category_values,
    code_column,
)
from earshot.features.enrichment import Catalogs
from earshot.features.history import REPEAT_COUNTS, add_history_features
from earshot.operators.one_hot import OneHot
from earshot.schemas import (
    ARTIST,
    EPISODE,
    FLAGS,
    PLAY_COLUMNS,
    PLAY_ID,
    TRACK,
    USER,
    require_columns,
)
from earshot.session import create_local_df, run_concurrently
from earshot.sources.sinks import write_table
from earshot.storage.tables import AppendTable

CALENDAR_FEATURES = ("hour", "day_of_week", "is_weekend")
SESSION_FEATURES = ("ts_diff", "session_pos", "session_len")
CATALOG_NUMERIC_COLUMNS = (
    "disc_number",
    "track_number",
    "popularity",
    "duration_ms",
    "album_total_tracks",
)
CATALOG_COLUMNS = (*CATALOG_NUMERIC_COLUMNS, *CATALOG_CATEGORIES)
ENCODED_COLUMNS = (
    "time_of_day",
    USER,
    "conn_country",
    EPISODE,
    TRACK,
    ARTIST,
    "explicit",
    "is_local",
    "is_playable",
    "album_type",
    "release_date_precision",
    "type",
    "language",
    "show_media_type",
)
SCALAR_FEATURES = (
    *FLAGS,
    *CALENDAR_FEATURES,
    *DAYPART_COUNTS,
    *SESSION_FEATURES,
    *REPEAT_COUNTS,
    *CATALOG_NUMERIC_COLUMNS,
    *map(code_column, ENCODED_COLUMNS),
)
OS_INDEX_COLUMN = "platform_os_index"
ONE_HOT_FEATURE = "platform_os_onehot"
FEATURE_TABLE_COLUMNS = (
    PLAY_ID,
    "target",
    "is_test",
    *SCALAR_FEATURES,
    OS_INDEX_COLUMN,
)

_OS_SCHEMA = f"{OS_INDEX_COLUMN} int, platform_os string"


def fit_os_encoder(
    plays: DataFrame, base_encoder: OneHot = OneHot("platform_os")
) -> OneHot:
    """Fit the `platform_os` vocabulary, appending new values after those in `base_encoder`.

    Each distinct platform string is parsed only once.
    """
    return base_encoder.extended(add_platform_os(plays.select("platform").distinct()))


@dataclass(frozen=True)
class Encoder:
    """The category codes and operating system vocabulary used to train a model."""

    codes: CategoryCodes
    systems: OneHot

    @classmethod
    def fit(
        cls,
        plays: DataFrame,
        category_values: DataFrame,
        encoder_dir: str,
        incremental: bool = False,
    ) -> "Encoder":
        """Fit codes for `category_values` and the OS vocabulary, and save them in `encoder_dir`.

        Any saved encoder is overwritten, or extended if `incremental` is set.
        """
        spark = plays.sparkSession
        dictionary = CategoryDictionary(spark, f"{encoder_dir}/dictionary")
        save_codes = dictionary.extend if incremental else dictionary.fit

        def fit_and_save_os_encoder() -> OneHot:
            base_encoders = (
                [_load_os_encoder(spark, encoder_dir)] if incremental else []
            )
            os_encoder = fit_os_encoder(plays, *base_encoders)
            vocabulary_df = create_local_df(
                spark, enumerate(os_encoder.values), _OS_SCHEMA
            )
            _get_os_table(spark, encoder_dir).replace(vocabulary_df.coalesce(1))
            return os_encoder

        _, os_encoder = run_concurrently(
            spark, [lambda: save_codes(category_values), fit_and_save_os_encoder]
        )
        return cls(dictionary.codes(), os_encoder)

    @classmethod
    def load(cls, spark: SparkSession, encoder_dir: str) -> "Encoder":
        codes = CategoryDictionary(spark, f"{encoder_dir}/dictionary").codes()
        return cls(codes, _load_os_encoder(spark, encoder_dir))

    def encode(
        self,
        plays: DataFrame,
        catalogs: Catalogs,
        source: DataFrame | PlayTotals | None = None,
    ) -> DataFrame:
        """Add catalog columns, category codes and `OS_INDEX_COLUMN`. Requires context columns."""
        encoded_df = self.codes.encode(plays, ENCODED_COLUMNS, catalogs, source)
        return self.systems.encode(encoded_df, spread_by=[PLAY_ID])


def _get_os_table(spark: SparkSession, encoder_dir: str) -> AppendTable:
    return AppendTable(spark, f"{encoder_dir}/operating_systems", _OS_SCHEMA)


def _load_os_encoder(spark: SparkSession, encoder_dir: str) -> OneHot:
    rows = sorted(_get_os_table(spark, encoder_dir).read().collect())
    return OneHot("platform_os", tuple(value for _, value in rows))


@dataclass(frozen=True)
class FeatureSet:
    """Feature rows, plus the encoder and catalogs needed to transform new plays consistently."""

    rows: DataFrame
    encoder: Encoder
    catalogs: Catalogs

    def write(self, path: str) -> DataFrame:
        """Write the table with a named 0/1 column per OS; return it with those as one array."""
        os_encoder = self.encoder.systems
        features_df = os_encoder.to_columns(self.rows.select(*FEATURE_TABLE_COLUMNS))
        return os_encoder.to_array(
            os_encoder.from_columns(write_table(features_df, path))
        )


def build_features(
    plays: DataFrame,
    tracks: DataFrame,
    episodes: DataFrame,
    encoder_dir: str,
    incremental: bool = False,
    add_history: Callable[[DataFrame], DataFrame] = add_history_features,
) -> FeatureSet:
    """Compute all features over labeled and unlabeled plays together, and save the encoder.

    If `incremental` is set, the encoder saved in `encoder_dir` is extended instead of overwritten.
    `add_history` may add extra columns along with the history features.
    Fails if a required play column is missing or a play id is null.
    """
    require_columns(plays, PLAY_COLUMNS, "the play table")
    spark = plays.sparkSession
    non_null_id = F.expr(
        f"coalesce({PLAY_ID}, raise_error('a play has a null {PLAY_ID}'))"
    )
    validated_plays = plays.withColumn(PLAY_ID, non_null_id)

    def fit_encoder() -> tuple[Encoder, Catalogs, PlayTotals]:
        tasks = (
            lambda: Catalogs.of(tracks, episodes, CATALOG_COLUMNS),
            lambda: PlayTotals.of(validated_plays, [*ENCODED_COLUMNS, "platform"]),
        )
        catalogs, totals = run_concurrently(spark, tasks)
        category_values = aggregate_category_values(totals, ENCODED_COLUMNS, catalogs)
        return (
            Encoder.fit(totals.by_context, category_values, encoder_dir, incremental),
            catalogs,
            totals,
        )

    (encoder, catalogs, totals), history_df = run_concurrently(
        spark, [fit_encoder, lambda: add_history(add_context(add_labels(plays)))]
    )
    return FeatureSet(encoder.encode(history_df, catalogs, totals), encoder, catalogs)
