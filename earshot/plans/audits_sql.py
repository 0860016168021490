"""DuckDB reference SQL for the audit queries."""

from earshot.plans.features_sql import ENRICHED, JOINED_CATALOGS, with_all_plays_cte
from earshot.plans.loading_sql import FETCHED_FILES, OFFLINE_TIME, SKIPPED
from earshot.schemas import PLAY_COLUMNS, REQUIRED_PLAY_COLUMNS
from earshot.sources.stored import TABLES

TABLE_SIZES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
        (SELECT count(*)::INT FROM (DESCRIBE {name})) AS n_columns
    FROM {name}""" for name in TABLES)

LOG_FILE_AUDIT = f"""
    SELECT file_name, len(names) AS n_columns, n_rows,
        list_contains(names, 'reason_end') AS has_outcome,
        coalesce(array_to_string(list_sort(
            [c FOR c IN {list(REQUIRED_PLAY_COLUMNS)} IF NOT list_contains(names, c)]), ','), '')
            AS missing_columns,
        coalesce(array_to_string(list_sort(list_distinct(
            [c FOR c IN names IF c NOT IN {PLAY_COLUMNS}])), ','), '') AS extra_columns
    FROM (
        SELECT file_name, string_split(arg_min(line, line_no), chr(9)) AS names,
            count(*) FILTER (place > 1 AND line != '') AS n_rows
        FROM (
            SELECT *, rank() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM log_lines)
        GROUP BY file_name)"""

CATALOG_FILE_AUDIT = f"""
    SELECT file_name, kind, CASE
        WHEN kind = 'other' THEN 'ignored'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN (doc->>'name') IS NULL THEN 'nameless'
        WHEN file_name > min(file_name) OVER (PARTITION BY kind, doc->>'name') THEN 'shadowed'
        ELSE 'used' END AS status
    FROM ({FETCHED_FILES})"""

CATALOG_FIELD_COVERAGE = f"""
    WITH RECURSIVE documents AS (
        SELECT *, count(*) OVER (PARTITION BY kind) AS total FROM ({FETCHED_FILES})
        WHERE kind != 'other' AND doc IS NOT NULL
    ), nodes AS (
        SELECT kind, file_name, total, NULL::VARCHAR AS path, doc AS node FROM documents
        UNION ALL
        SELECT kind, file_name, total, concat_ws('.', path, member.key), member.value
        FROM (
            SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member FROM nodes
            WHERE json_type(node) = 'OBJECT')
    )
    SELECT kind, path, count(DISTINCT file_name) AS present,
        count(DISTINCT file_name) FILTER (json_type(node) != 'NULL') AS filled,
        filled / max(total) AS share
    FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT' GROUP BY kind, path"""

VALIDATE_PLAY_LOGS = with_all_plays_cte(
    f"""
    WITH placed AS (
        SELECT *, row_number() OVER (
                PARTITION BY source, {", ".join(PLAY_COLUMNS[1:])} ORDER BY obs_id) AS nth_copy,
            max(ts) OVER (PARTITION BY source ORDER BY obs_id) AS latest
        FROM plays
    ), counts AS (
        SELECT source, count(obs_id) AS total,
            count(obs_id) FILTER (ts IS NULL) AS null_ts,
            count(obs_id) FILTER (username IS NULL) AS null_username,
            count(obs_id) FILTER (shuffle IS NULL OR offline IS NULL OR incognito_mode IS NULL)
                AS null_flag,
            count(obs_id) FILTER (master_metadata_track_name IS NULL AND episode_name IS NULL
                AND audiobook_title IS NULL) AS no_content,
            count(master_metadata_track_name || episode_name) AS track_and_episode,
            count(obs_id) FILTER (abs(offline_timestamp::HUGEINT) > 9223372036)
                AS epoch_out_of_range,
            count(obs_id) FILTER (nth_copy > 1) AS repeated_play,
            count(obs_id) FILTER (ts < latest - INTERVAL 86400 SECONDS) AS late_play
        FROM (VALUES ('train'), ('test')) logs(source) LEFT JOIN placed USING (source)
        GROUP BY source
    )
    SELECT source, rule, violations, total
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, total)) INTO NAME rule VALUE violations)"""
)

ENRICHED_NULL_COUNTS = with_all_plays_cte(f"""
    WITH joined AS (
        SELECT p.* EXCLUDE (source) REPLACE ({OFFLINE_TIME} AS offline_timestamp),
            enriched.* EXCLUDE (obs_id, track_file, episode_file), t.available_markets,
            t.album.release_date_precision AS album_release_date_precision,
            t.album.available_markets AS album_available_markets, e.languages, e.release_date,
            e.is_externally_hosted, e."show".total_episodes AS show_total_episodes,
            e."show".explicit AS show_explicit, e."show".languages AS show_languages,
            e."show".is_externally_hosted AS show_is_externally_hosted,
            e."show".available_markets AS show_available_markets, e."show".type AS show_type
        FROM {JOINED_CATALOGS} JOIN ({ENRICHED}) enriched USING (obs_id)
    )
    SELECT column_name, total - filled AS null_count, total
    FROM (
        UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM joined)
        ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE filled)""")

CATALOG_LOOKUP = """
    SELECT kind, name, file_name, count(*) OVER title AS n_docs, duration_ms, explicit, popularity,
        parent_name, release_date
    FROM (
        SELECT 'track' AS kind, name, file_name, duration_ms, explicit, popularity,
            album.name AS parent_name, album.release_date AS release_date
        FROM track_docs
        UNION ALL
        SELECT 'episode', name, file_name, duration_ms, explicit, NULL, "show".name, release_date
        FROM episode_docs)
    WHERE name IS NOT NULL
    WINDOW title AS (PARTITION BY kind, name)
    QUALIFY file_name = min(file_name) OVER title"""

MISSING_CATALOG_TITLES = with_all_plays_cte("""
    WITH documents AS (
        SELECT 'track' AS kind, name, uri FROM track_docs
        UNION ALL SELECT 'episode', name, uri FROM episode_docs
    ), mentions AS (
        SELECT 'track' AS kind, master_metadata_track_name AS name, track_uri AS uri, username
        FROM plays
        UNION ALL SELECT 'episode', episode_name, episode_uri, username FROM plays
    ), unmatched AS (
        SELECT *, count(uri) OVER (PARTITION BY kind, name, uri) AS uses
        FROM mentions ANTI JOIN documents USING (kind, name) WHERE name IS NOT NULL
    ), titles AS (
        SELECT kind, name, count(*) AS plays, count(DISTINCT username) AS users,
            first(uri ORDER BY uses DESC, uri) AS uri
        FROM unmatched GROUP BY kind, name
    )
    SELECT *, EXISTS (FROM documents d WHERE d.kind = titles.kind AND d.uri = titles.uri)
        AS uri_in_catalog
    FROM titles""")

TITLE_JOIN_AUDIT = with_all_plays_cte("""
    WITH chosen AS (
        SELECT *, count(*) OVER title AS n_docs FROM track_docs WHERE name IS NOT NULL
        WINDOW title AS (PARTITION BY name)
        QUALIFY n_docs > 1 AND file_name = min(file_name) OVER title
    )
    SELECT name, file_name AS chosen_file, n_docs, count(obs_id) AS plays,
        count(*) FILTER (track_uri != uri) AS other_uri_plays,
        count(master_metadata_album_artist_name) - count(*) FILTER (
            list_contains([artist.name FOR artist IN artists], master_metadata_album_artist_name))
            AS other_artist_plays
    FROM chosen LEFT JOIN plays ON master_metadata_track_name = name
    GROUP BY name, file_name, n_docs""")

RECORDING_GROUPS = f"""
    WITH RECURSIVE identities AS (
        SELECT file_name, ['code', external_ids.isrc] AS identity FROM track_docs
        WHERE external_ids.isrc != ''
        UNION ALL
        SELECT file_name, ['title', name, artists[1].id] FROM track_docs
        WHERE name != '' AND artists[1].id != ''
    ), links AS (
        SELECT DISTINCT a.file_name AS here, b.file_name AS there
        FROM identities a JOIN identities b USING (identity)
    ), reached AS (
        SELECT file_name AS origin, file_name FROM track_docs
        WHERE file_name NOT IN (SELECT here FROM links WHERE there < here)
        UNION
        SELECT origin, there FROM reached JOIN links ON here = file_name
    ), members AS (
        SELECT file_name, uri, min(origin) AS group_file
        FROM reached JOIN track_docs USING (file_name) GROUP BY file_name, uri
    ), listening AS (
        SELECT group_file, count(*) AS plays, avg({SKIPPED}) AS rate
        FROM (SELECT DISTINCT group_file, uri FROM members) JOIN train_plays ON track_uri = uri
        GROUP BY group_file
    )
    SELECT file_name, group_file, count(*) OVER (PARTITION BY group_file) AS group_size,
        coalesce(plays, 0) AS group_plays, rate AS group_skip_rate
    FROM members LEFT JOIN listening USING (group_file)"""
