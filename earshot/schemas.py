"""Column names and declared schemas of the play logs and the media catalogs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PLAY_ID = "obs_id"
USER = "username"
TRACK = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"
ALBUM = "master_metadata_album_album_name"
EPISODE = "episode_name"
SHOW = "episode_show_name"
OUTCOME = "reason_end"
FLAGS = ("shuffle", "offline", "incognito_mode")

# Categorical columns of the play logs.
PLAY_CATEGORIES = (
    USER,
    "platform",
    "conn_country",
    "ip_addr",
    TRACK,
    ARTIST,
    ALBUM,
    EPISODE,
    SHOW,
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PLAY_FIELDS = {
    PLAY_ID: INTEGER,
    "ts": TIMESTAMP,
    USER: TEXT,
    "platform": TEXT,
    "conn_country": TEXT,
    "ip_addr": TEXT,
    TRACK: TEXT,
    ARTIST: TEXT,
    ALBUM: TEXT,
    "track_uri": TEXT,
    EPISODE: TEXT,
    SHOW: TEXT,
    "episode_uri": TEXT,
    "audiobook_title": TEXT,
    "audiobook_uri": TEXT,
    "audiobook_chapter_uri": TEXT,
    "audiobook_chapter_title": TEXT,
    OUTCOME: TEXT,
    "shuffle": BOOLEAN,
    "offline": BOOLEAN,
    "offline_timestamp": INTEGER,
    "incognito_mode": BOOLEAN,
}
PLAY_COLUMNS = tuple(_PLAY_FIELDS)
REQUIRED_PLAY_COLUMNS = tuple(name for name in PLAY_COLUMNS if name != OUTCOME)

PLAY_SCHEMA = build_struct(**_PLAY_FIELDS)
UNLABELED_PLAY_SCHEMA = build_struct(
    **{name: _PLAY_FIELDS[name] for name in REQUIRED_PLAY_COLUMNS}
)
FEED_PLAY_SCHEMA = build_struct(**_PLAY_FIELDS, sent_at=TIMESTAMP)
LOG_LINE_SCHEMA = build_struct(file_name=TEXT, line_no=INTEGER, line=TEXT)
CATALOG_FILE_SCHEMA = build_struct(file_name=TEXT, body=TEXT)

_COMMON_DOCUMENT_FIELDS = dict(
    id=TEXT,
    uri=TEXT,
    href=TEXT,
    external_urls=build_struct(web=TEXT),
    type=TEXT,
    name=TEXT,
)
_ARTISTS_TYPE = ArrayType(build_struct(id=TEXT, name=TEXT))
_IMAGES_TYPE = ArrayType(build_struct(url=TEXT, height=INTEGER, width=INTEGER))
_PODCAST_FIELDS = dict(
    description=TEXT,
    html_description=TEXT,
    explicit=BOOLEAN,
    is_externally_hosted=BOOLEAN,
    languages=TEXT_ARRAY,
    images=_IMAGES_TYPE,
)

TRACK_DOCUMENT_SCHEMA = build_struct(
    **_COMMON_DOCUMENT_FIELDS,
    duration_ms=INTEGER,
    disc_number=INTEGER,
    track_number=INTEGER,
    popularity=INTEGER,
    explicit=BOOLEAN,
    is_local=BOOLEAN,
    preview_url=TEXT,
    available_markets=TEXT_ARRAY,
    artists=_ARTISTS_TYPE,
    external_ids=build_struct(isrc=TEXT),
    album=build_struct(
        **_COMMON_DOCUMENT_FIELDS,
        release_date=TEXT,
        release_date_precision=TEXT,
        album_type=TEXT,
        total_tracks=INTEGER,
        available_markets=TEXT_ARRAY,
        artists=_ARTISTS_TYPE,
        images=_IMAGES_TYPE,
    ),
)

EPISODE_DOCUMENT_SCHEMA = build_struct(
    **_COMMON_DOCUMENT_FIELDS,
    **_PODCAST_FIELDS,
    release_date=TEXT,
    release_date_precision=TEXT,
    duration_ms=INTEGER,
    is_playable=BOOLEAN,
    language=TEXT,
    audio_preview_url=TEXT,
    show=build_struct(
        **_COMMON_DOCUMENT_FIELDS,
        **_PODCAST_FIELDS,
        publisher=TEXT,
        media_type=TEXT,
        total_episodes=INTEGER,
        available_markets=TEXT_ARRAY,
        copyrights=ArrayType(build_struct(text=TEXT, type=TEXT)),
    ),
)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast with a `ValueError` listing all required columns that are missing."""
    existing_columns = set(df.columns)
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )
