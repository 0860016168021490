"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from earshot.plans.features_sql import (
    DAYPART_COUNTS,
    ENRICHED,
    LOCAL_TIMES,
    PLATFORM_OS,
    repeat_counts_sql,
)
from earshot.plans.loading_sql import (
    FEED_PLAYS,
    NAMED_DOCUMENTS,
    OFFLINE_TIME,
    SKIP_AGGREGATES,
    SKIPPED,
    TRAINING_PLAYS,
    validated_lines_sql,
)

STREAM_LOG_FILES = f"""
    SELECT file_name, count(line) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
        count(reason_end) FILTER (reason IS NULL) AS labeled,
        min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
    FROM (SELECT DISTINCT file_name FROM log_lines)
    LEFT JOIN ({validated_lines_sql("file_name, obs_id")}) USING (file_name) GROUP BY file_name"""

STREAM_INGEST_PLAYS = f"""
    SELECT * REPLACE ({OFFLINE_TIME} AS offline_timestamp), ts::DATE AS play_date
    FROM ({FEED_PLAYS})"""

STREAM_ENRICH_PLAYS = f"""
    WITH plays AS ({FEED_PLAYS})
    SELECT obs_id, track_file, episode_file, duration_ms, explicit, popularity,
        {PLATFORM_OS} AS platform_os, hour, day_of_week, time_of_day
    FROM plays JOIN ({ENRICHED}) USING (obs_id) JOIN ({LOCAL_TIMES}) USING (obs_id)"""

STREAM_CATALOG_LOOKUP = f"""
    SELECT kind, name, min(file_name) AS file_name, count(*) AS n_docs,
        first(duration_ms ORDER BY file_name) AS duration_ms,
        first(explicit ORDER BY file_name) AS explicit
    FROM ({NAMED_DOCUMENTS}) GROUP BY kind, name"""

STREAM_HOURLY_SKIP_RATES = f"""
    SELECT date_trunc('hour', ts) AS window_start, platform, {SKIP_AGGREGATES}
    FROM ({FEED_PLAYS}) WHERE ts IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2"""

STREAM_USER_PROFILES = f"""
    WITH plays AS ({FEED_PLAYS})
    SELECT username, {DAYPART_COUNTS}, sum({SKIPPED})::BIGINT AS skips, max(ts) AS last_ts,
        last(platform ORDER BY ts, obs_id) FILTER (ts IS NOT NULL) AS last_platform
    FROM plays JOIN ({LOCAL_TIMES}) USING (obs_id) WHERE username IS NOT NULL GROUP BY username"""

STREAM_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY username ORDER BY ts) AS gap
        FROM ({TRAINING_PLAYS}) WHERE username IS NOT NULL AND ts IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER (
            PARTITION BY username ORDER BY ts) AS number
        FROM gaps
    )
    SELECT username, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS plays,
        sum({SKIPPED})::BIGINT AS skips
    FROM numbered GROUP BY username, number"""

STREAM_REPETITION_COUNTS = (
    f"WITH plays AS ({TRAINING_PLAYS}) {repeat_counts_sql('ORDER BY obs_id')}"
)
