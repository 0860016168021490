"""DuckDB SQL for the loading queries, plus fragments shared by the other SQL modules."""

from collections.abc import Sequence

from earshot.schemas import FLAGS, PLAY_COLUMNS, REQUIRED_PLAY_COLUMNS
from earshot.sources.play_logs import NULL_MARKERS

PLAY_COLUMN_LIST = ", ".join(PLAY_COLUMNS)
SKIPPED = "CASE WHEN reason_end IN ('fwdbtn', 'unknown') THEN 1 ELSE 0 END"
TARGET = "CASE WHEN reason_end = 'fwdbtn' THEN 1 ELSE 0 END"
SKIP_AGGREGATES = f"""
    count(*) AS plays, sum({SKIPPED})::BIGINT AS skips, sum({SKIPPED}) / count(*) AS skip_rate"""
OFFLINE_TIME = """
    CASE WHEN offline_timestamp BETWEEN -9223372036 AND 9223372036
    THEN make_timestamp(offline_timestamp * 1000000) END"""

# Convert to naive UTC timestamps so results do not depend on the connection's time zone.
TRAINING_PLAYS = (
    "SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM train_plays"
)
ALL_PLAYS = f"""
    SELECT *, 'train' AS source FROM ({TRAINING_PLAYS})
    UNION ALL BY NAME
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), 'test' AS source FROM test_plays"""
FEED_PLAYS = """
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(sent_at)) AS sent_at)
    FROM play_feed"""

STACK_PLAY_LOGS = f"""
    SELECT * REPLACE ({OFFLINE_TIME} AS offline_timestamp),
        {TARGET} AS target, {SKIPPED} AS skipped, reason_end IS NULL AS is_test
    FROM ({ALL_PLAYS})"""

FLATTEN_NESTED = """
    SELECT file_name, id, uri, href, external_urls.web AS external_urls_web, type, name,
        duration_ms, disc_number, track_number, popularity, explicit, is_local, preview_url,
        external_ids.isrc AS external_ids_isrc, album.id AS album_id, album.uri AS album_uri,
        album.href AS album_href, album.external_urls.web AS album_external_urls_web,
        album.type AS album_type, album.name AS album_name,
        album.release_date AS album_release_date,
        album.release_date_precision AS album_release_date_precision,
        album.album_type AS album_album_type, album.total_tracks AS album_total_tracks
    FROM track_docs"""

SORTED_LISTENING_HISTORY = f"""
    SELECT obs_id, row_number() OVER (ORDER BY username NULLS LAST, ts NULLS LAST, obs_id)
        AS position, username, ts
    FROM ({ALL_PLAYS})"""

_RAW_VALUES = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in PLAY_COLUMNS
)
_TYPED_FLAGS = ", ".join(
    f"CASE lower({flag}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {flag}"
    for flag in FLAGS
)
_ANY_BAD_FLAG = " OR ".join(f"lower({flag}) NOT IN ('true', 'false')" for flag in FLAGS)
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"


def _typed_lines_sql(required_columns: Sequence[str], iso_ts_expr: str) -> str:
    return rf"""
    WITH split AS (
        SELECT *, [
            CASE WHEN f LIKE '"%"' || chr(9) THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
            FOR f IN regexp_extract_all(line || chr(9), '("([^"]|"")*"|[^\t]*)\t')
        ] AS texts
        FROM log_lines
    ), headed AS (
        SELECT *, first(texts) OVER file AS names, row_number() OVER file AS place,
            [CASE WHEN f NOT IN {NULL_MARKERS} THEN f END FOR f IN texts] AS fields
        FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    ), raw AS (
        SELECT {_RAW_VALUES}, file_name, line_no, line,
            list_has_all(names, {list(required_columns)}) AS has_columns,
            len(fields) = len(names) AS has_fields
        FROM headed WHERE place > 1 AND line != ''
    )
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(obs_id, '[+-]?\d+') THEN try_cast(obs_id AS BIGINT) END
            AS obs_id,
        make_timestamp(epoch_us(try_cast(CASE
            WHEN regexp_full_match(ts, '{_DATETIME_PATTERN}') THEN ts || 'Z'
            WHEN regexp_full_match(ts, '{_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)') THEN ts
        END AS TIMESTAMPTZ))) AS ts,
        CASE WHEN abs(try_cast(offline_timestamp AS DECIMAL(30, 6))) <= 9223372036
                AND NOT regexp_matches(offline_timestamp, '[\s_]')
            THEN make_timestamp((offline_timestamp::DECIMAL(30, 6) * 1000000)::BIGINT)
        END AS offline_timestamp,
        {_TYPED_FLAGS}
    ), raw.ts IS NOT NULL AS has_ts_text, {_ANY_BAD_FLAG} AS has_bad_flag
    FROM (SELECT * REPLACE ({iso_ts_expr} AS ts) FROM raw) raw"""


TYPED_LINES = _typed_lines_sql(REQUIRED_PLAY_COLUMNS, "ts")


def validated_lines_sql(dedup_keys: str, typed_lines: str = TYPED_LINES) -> str:
    """Build SQL that adds a rejection `reason` to invalid lines and duplicates on `dedup_keys`."""
    return f"""
    SELECT *, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY fault, {dedup_keys} ORDER BY file_name, line_no) > 1
        THEN 'duplicate_id' END) AS reason
    FROM (
        SELECT *, CASE
            WHEN NOT has_columns THEN 'missing_column'
            WHEN NOT has_fields THEN 'field_count'
            WHEN obs_id IS NULL THEN 'bad_id'
            WHEN has_ts_text AND ts IS NULL THEN 'bad_ts'
            WHEN has_bad_flag THEN 'bad_flag'
        END AS fault
        FROM ({typed_lines}))"""


LOAD_PLAY_LOGS = f"""
    SELECT {PLAY_COLUMN_LIST}, file_name, line_no FROM ({validated_lines_sql("obs_id")}) WHERE reason IS NULL"""

REJECTED_LOG_LINES = f"""
    SELECT file_name, line_no, reason, line FROM ({validated_lines_sql("obs_id")})
    WHERE reason IS NOT NULL"""

# Normalize to ISO 8601: reorder day-first dates, add missing seconds and the UTC offset's colon.
_NORMALIZED_TIMESTAMP = r"""
    ts.regexp_replace('^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4')
    .regexp_replace('^(.{11}\d\d:\d\d)($|[Z+-])', '\1:00\2')
    .regexp_replace('([+-]\d\d)(\d\d)$', '\1:\2')"""
_REPLAYED = f"""
    SELECT l.*, r.reason AS old_reason FROM ({_typed_lines_sql(["obs_id", "ts"], _NORMALIZED_TIMESTAMP)}) l
    JOIN ({REJECTED_LOG_LINES}) r USING (file_name, line_no)"""
REPLAY_QUARANTINE_JOB = f"""
    WITH judged AS (
        SELECT *, coalesce(reason, CASE WHEN obs_id IN (SELECT obs_id FROM ({LOAD_PLAY_LOGS}))
            THEN 'duplicate_id' END) AS new_reason
        FROM ({validated_lines_sql("obs_id", _REPLAYED)}))
    FROM (SELECT file_name, line_no, old_reason, new_reason FROM judged) LEFT JOIN (
        SELECT file_name, line_no, obs_id, ts, username, reason_end FROM judged
        WHERE new_reason IS NULL) USING (file_name, line_no)"""

# Classify each catalog file by name. `doc` is NULL unless the body is a single JSON object.
FETCHED_FILES = """
    SELECT file_name,
        CASE WHEN starts_with(file_name, 'api_track') THEN 'track'
            WHEN starts_with(file_name, 'api_episode') THEN 'episode' ELSE 'other' END AS kind,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END
            AS doc
    FROM catalog_files"""

NAMED_DOCUMENTS = f"""
    SELECT kind, file_name, doc->>'name' AS name, (doc->>'duration_ms')::BIGINT AS duration_ms,
        (doc->>'explicit')::BOOLEAN AS explicit,
        CASE kind WHEN 'track' THEN (doc->>'popularity')::BIGINT END AS popularity
    FROM ({FETCHED_FILES}) WHERE kind != 'other' AND (doc->>'name') IS NOT NULL"""

LOAD_TRACK_CATALOG = f"""
    SELECT file_name, doc->>'name' AS name,
        (doc->>'duration_ms')::BIGINT AS duration_ms,
        (doc->>'disc_number')::BIGINT AS disc_number,
        (doc->>'track_number')::BIGINT AS track_number,
        (doc->>'popularity')::BIGINT AS popularity,
        (doc->>'explicit')::BOOLEAN AS explicit,
        (doc->>'is_local')::BOOLEAN AS is_local,
        (doc->'available_markets')::VARCHAR[] AS available_markets,
        doc->>'$.album.name' AS album_name,
        doc->>'$.album.type' AS album_type,
        doc->>'$.album.album_type' AS album_album_type,
        (doc->>'$.album.total_tracks')::BIGINT AS album_total_tracks,
        doc->>'$.album.release_date' AS album_release_date,
        doc->>'$.album.release_date_precision' AS album_release_date_precision,
        (doc->'$.album.available_markets')::VARCHAR[] AS album_available_markets
    FROM ({FETCHED_FILES}) WHERE kind = 'track' AND doc IS NOT NULL"""

LOAD_EPISODE_CATALOG = f"""
    SELECT file_name, doc->>'name' AS name, doc->>'type' AS type, doc->>'language' AS language,
        (doc->'languages')::VARCHAR[] AS languages,
        doc->>'release_date' AS release_date,
        doc->>'release_date_precision' AS release_date_precision,
        (doc->>'duration_ms')::BIGINT AS duration_ms,
        (doc->>'explicit')::BOOLEAN AS explicit,
        (doc->>'is_externally_hosted')::BOOLEAN AS is_externally_hosted,
        (doc->>'is_playable')::BOOLEAN AS is_playable,
        doc->>'$.show.name' AS show_name,
        doc->>'$.show.publisher' AS show_publisher,
        doc->>'$.show.type' AS show_type,
        doc->>'$.show.media_type' AS show_media_type,
        (doc->>'$.show.total_episodes')::BIGINT AS show_total_episodes,
        (doc->>'$.show.explicit')::BOOLEAN AS show_explicit,
        (doc->>'$.show.is_externally_hosted')::BOOLEAN AS show_is_externally_hosted,
        (doc->'$.show.languages')::VARCHAR[] AS show_languages,
        (doc->'$.show.available_markets')::VARCHAR[] AS show_available_markets
    FROM ({FETCHED_FILES}) WHERE kind = 'episode' AND doc IS NOT NULL"""
