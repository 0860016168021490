"""DuckDB SQL for the incremental updates, each as a full recomputation from the merged data."""

import json

from earshot.features.table import ENCODED_COLUMNS, SCALAR_FEATURES
from earshot.plans.features_sql import (
    CATEGORY_DICTIONARY,
    FROM_ENRICHED_PLAYS,
    FEATURE_TABLE,
    DAYPART_PROFILES,
    SESSIONS,
    PLATFORM_OS,
    OS_VOCABULARY,
    dictionary,
    with_all_plays_cte,
    repeat_counts_sql,
)
from earshot.plans.loading_sql import (
    ALL_PLAYS,
    FEED_PLAYS,
    FETCHED_FILES,
    NAMED_DOCUMENTS,
    PLAY_COLUMN_LIST,
    SKIP_AGGREGATES,
    TARGET,
    TRAINING_PLAYS,
)
from earshot.plans.skips_sql import SKIP_RATE_BY_ARTIST
from earshot.schemas import PLAY_CATEGORIES


def _merged(log_sql: str) -> str:
    return f"""
    SELECT {PLAY_COLUMN_LIST} FROM ({log_sql}) ANTI JOIN play_feed USING (obs_id)
    UNION ALL SELECT {PLAY_COLUMN_LIST} FROM ({FEED_PLAYS})"""


def _sequence_features_sql(log_sql: str) -> str:
    return f"""
    WITH plays AS ({log_sql})
    SELECT * EXCLUDE (new_session) FROM ({SESSIONS}) JOIN ({repeat_counts_sql()}) USING (obs_id)"""


def _change_type_sql(key: str) -> str:
    """Build the `change` expression, which compares the `old` and `new` rows on all columns."""
    return f"""
    CASE WHEN old.{key} IS NULL THEN 'inserted'
        WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'kept' END AS change"""


UPSERT_PLAY_LOG = f"""
    SELECT new.*, {_change_type_sql("obs_id")}
    FROM ({_merged(ALL_PLAYS)}) new
    LEFT JOIN (SELECT {PLAY_COLUMN_LIST} FROM ({ALL_PLAYS})) old ON old.obs_id = new.obs_id"""

UPSERT_CATALOGS = f"""
    WITH old AS (
        SELECT 'track' AS kind, file_name, name, duration_ms, explicit, popularity FROM track_docs
        UNION ALL SELECT 'episode', file_name, name, duration_ms, explicit, NULL FROM episode_docs
    ), fetched AS ({NAMED_DOCUMENTS}),
    new AS (FROM old ANTI JOIN fetched USING (kind, file_name) UNION ALL FROM fetched)
    SELECT new.*, {_change_type_sql("file_name")},
        new.name IS NOT NULL
            AND new.file_name = min(new.file_name) OVER (PARTITION BY new.kind, new.name)
            AS is_first
    FROM new LEFT JOIN old ON old.kind = new.kind AND old.file_name = new.file_name"""

INCREMENTAL_ARTIST_SKIP_RATES = f"""
    SELECT new.*, coalesce(old.plays, 0) AS plays_before, coalesce(old.skips, 0) AS skips_before
    FROM (
        SELECT master_metadata_album_artist_name AS artist, {SKIP_AGGREGATES}
        FROM ({_merged(TRAINING_PLAYS)}) WHERE artist IS NOT NULL GROUP BY artist) new
    LEFT JOIN ({SKIP_RATE_BY_ARTIST}) old ON old.artist = new.artist"""

DAILY_SKIP_ROLLUP = f"""
    WITH touched AS (
        SELECT ts::DATE AS day FROM ({FEED_PLAYS})
        UNION SELECT ts::DATE FROM ({TRAINING_PLAYS}) SEMI JOIN play_feed USING (obs_id)
    ), days AS (
        SELECT ts::DATE AS play_date, count(DISTINCT username) AS users, {SKIP_AGGREGATES}
        FROM ({_merged(TRAINING_PLAYS)}) WHERE ts IS NOT NULL GROUP BY play_date
    )
    SELECT *, EXISTS (FROM touched WHERE day = play_date) AS rewritten FROM days"""

INCREMENTAL_SEQUENCE_FEATURES = f"""
    SELECT new.obs_id, {_change_type_sql("obs_id")}, new.* EXCLUDE (obs_id)
    FROM ({_sequence_features_sql(_merged(ALL_PLAYS))}) new
    LEFT JOIN ({_sequence_features_sql(ALL_PLAYS)}) old ON old.obs_id = new.obs_id
    WHERE change != 'kept'"""

_SAVED_CODES = (
    f"plays AS ({ALL_PLAYS}), saved AS ({dictionary('plays', PLAY_CATEGORIES)})"
)

EXTEND_CATEGORY_DICTIONARY = f"""
    WITH {_SAVED_CODES}, added AS (
        FROM ({dictionary("play_feed", PLAY_CATEGORIES)}) ANTI JOIN saved USING (column_name, value)
    )
    SELECT column_name, value,
        row_number() OVER (PARTITION BY column_name ORDER BY is_new, first_obs_id) AS code, is_new
    FROM (SELECT *, false AS is_new FROM saved UNION ALL SELECT *, true FROM added)"""

_CODE_LOOKUPS = ", ".join(
    f"coalesce((SELECT code FROM saved WHERE column_name = '{name}' AND value = {name}), 0)"
    f" AS int_{name}"
    for name in PLAY_CATEGORIES
)
_UNSEEN_VALUE_COUNT = " + ".join(
    f"({name} IS NOT NULL AND int_{name} = 0)::INT" for name in PLAY_CATEGORIES
)

ENCODE_NEW_PLAYS = f"""
    WITH {_SAVED_CODES}
    SELECT obs_id, COLUMNS('^int_'), {_UNSEEN_VALUE_COUNT} AS unseen_values,
        [(name IS NOT DISTINCT FROM platform_os)::INT FOR name IN vocabulary] AS platform_os_onehot
    FROM (
        SELECT *, {_CODE_LOOKUPS}, {PLATFORM_OS} AS platform_os, ({OS_VOCABULARY}) AS vocabulary
        FROM ({FEED_PLAYS}))"""


def _refreshed_catalog_sql(kind: str) -> str:
    stored_table = f"main.{kind}_docs"
    fetched_sql = (
        f"FROM ({FETCHED_FILES}) WHERE kind = '{kind}' AND (doc->>'name') IS NOT NULL"
    )
    doc_with_file_name = "json_merge_patch(doc, json_object('file_name', file_name))"
    return f"""
    FROM {stored_table} ANTI JOIN ({fetched_sql}) USING (file_name)
    UNION ALL BY NAME SELECT unnest(json_transform({doc_with_file_name}, '{json.dumps(_READ_FIELDS)}'))
    FROM ({fetched_sql})"""


_READ_FIELDS = {
    **dict.fromkeys(
        ["file_name", "name", "type", "language", "release_date_precision"], "TEXT"
    ),
    **dict.fromkeys(
        ["duration_ms", "disc_number", "track_number", "popularity"], "BIGINT"
    ),
    **dict.fromkeys(["explicit", "is_local", "is_playable"], "BOOLEAN"),
    "album": {"type": "TEXT", "total_tracks": "BIGINT"},
    "show": {"media_type": "TEXT"},
}
_EXISTING_CODE_LOOKUPS = ", ".join(
    f"coalesce((SELECT code FROM codes WHERE column_name = '{name}' AND value = {name}::TEXT), 0)"
    f" AS int_{name}"
    for name in ENCODED_COLUMNS
)
_SCALAR_COLUMNS = ", ".join(["obs_id", "target", "is_test", *SCALAR_FEATURES])

REFRESH_FEATURES_JOB = f"""
    WITH old AS (
        SELECT {_SCALAR_COLUMNS}, list_position(platform_os_onehot, 1) AS place FROM ({FEATURE_TABLE})
    ), old_codes AS ({CATEGORY_DICTIONARY}), old_systems AS ({with_all_plays_cte(OS_VOCABULARY)})
    FROM (
        WITH plays AS ({_merged(ALL_PLAYS)}),
        track_docs AS ({_refreshed_catalog_sql("track")}), episode_docs AS ({_refreshed_catalog_sql("episode")}),
        described AS ({FROM_ENRICHED_PLAYS}),
        codes AS (
            SELECT column_name, value,
                row_number() OVER (PARTITION BY column_name ORDER BY is_new, first_obs_id) AS code
            FROM (
                SELECT *, false AS is_new FROM old_codes UNION ALL
                SELECT *, true FROM ({dictionary("described", ENCODED_COLUMNS)})
                ANTI JOIN old_codes USING (column_name, value))
        ), systems AS (
            SELECT o.vocabulary || [
                name FOR name IN n.vocabulary IF list_position(o.vocabulary, name) IS NULL
            ] AS vocabulary
            FROM old_systems o, ({OS_VOCABULARY}) n
        ), new AS (
            SELECT {_SCALAR_COLUMNS}, place
            FROM (
                SELECT *, {TARGET} AS target, reason_end IS NULL AS is_test, {_EXISTING_CODE_LOOKUPS},
                    list_position((FROM systems), {PLATFORM_OS}) AS place
                FROM described)
            JOIN ({SESSIONS}) USING (obs_id) JOIN ({repeat_counts_sql()}) USING (obs_id)
            LEFT JOIN ({DAYPART_PROFILES}) USING (username)
        )
        SELECT new.* EXCLUDE (place),
            [(n = new.place)::INT FOR n IN generate_series(1, len(vocabulary))]
                AS platform_os_onehot,
            {_change_type_sql("obs_id")}
        FROM new LEFT JOIN old ON old.obs_id = new.obs_id, systems)"""
