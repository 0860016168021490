"""DuckDB SQL for the session queries."""

from earshot.plans.features_sql import SESSIONS, with_all_plays_cte, repeat_counts_sql
from earshot.plans.loading_sql import SKIP_AGGREGATES, SKIPPED, TARGET

_PLAYS_WITH_SESSIONS = f"plays JOIN ({SESSIONS}) USING (obs_id)"

SESSION_SUMMARY = with_all_plays_cte(
    f"""
    SELECT username, session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS plays,
        count(reason_end) AS labeled, sum({SKIPPED})::BIGINT AS skips,
        count(DISTINCT master_metadata_album_artist_name) AS artists,
        first(platform ORDER BY session_pos) AS first_platform,
        last(reason_end ORDER BY session_pos) AS last_reason
    FROM {_PLAYS_WITH_SESSIONS} WHERE username IS NOT NULL GROUP BY username, session_id"""
)

SESSION_GAP_SENSITIVITY = with_all_plays_cte("""
    WITH rules AS (SELECT unnest([300, 900, 1800, 3600, 28800]) AS gap_seconds),
    gaps AS (
        SELECT username, row_number() OVER history AS place, ts - lag(ts) OVER history AS gap
        FROM plays WHERE username IS NOT NULL
        WINDOW history AS (PARTITION BY username ORDER BY ts NULLS LAST, obs_id)
    ), numbered AS (
        SELECT gap_seconds, username, sum(if(gap > to_seconds(gap_seconds), 1, 0)) OVER (
            PARTITION BY gap_seconds, username ORDER BY place) AS number
        FROM (SELECT *, unnest((SELECT list(gap_seconds) FROM rules)) AS gap_seconds FROM gaps)
    )
    SELECT gap_seconds, count(n) AS sessions, count(*) FILTER (n = 1) AS single_play_sessions,
        avg(n) AS mean_plays, max(n) AS max_plays
    FROM rules LEFT JOIN (SELECT *, count(*) AS n FROM numbered GROUP BY ALL) USING (gap_seconds)
    GROUP BY gap_seconds""")

SKIP_STREAKS = with_all_plays_cte(f"""
    SELECT arg_min(obs_id, session_pos) AS first_obs_id,
        arg_max(obs_id, session_pos) AS last_obs_id,
        username, session_id, min(session_pos) AS start_pos, count(*) AS skips
    FROM (
        SELECT *, sum(1 - {SKIPPED}) OVER (
            PARTITION BY username, session_id ORDER BY session_pos) AS other_plays
        FROM {_PLAYS_WITH_SESSIONS} WHERE username IS NOT NULL)
    WHERE {SKIPPED} = 1 GROUP BY username, session_id, other_plays""")

SKIP_RATE_BY_SESSION_POSITION = with_all_plays_cte(f"""
    SELECT session_pos, shuffle, {SKIP_AGGREGATES} FROM {_PLAYS_WITH_SESSIONS}
    WHERE source = 'train' AND username IS NOT NULL AND shuffle IS NOT NULL
    GROUP BY session_pos, shuffle""")

SKIP_RATE_BY_FAMILIARITY = with_all_plays_cte(f"""
    SELECT if(user_track_count = 0, 0, pow(2, floor(log2(user_track_count + 0.5))))::BIGINT
            AS track_band,
        if(user_artist_count = 0, 0, pow(2, floor(log2(user_artist_count + 0.5))))::BIGINT
            AS artist_band,
        {SKIP_AGGREGATES}
    FROM plays JOIN ({repeat_counts_sql()}) USING (obs_id)
    WHERE source = 'train' AND username IS NOT NULL AND master_metadata_track_name IS NOT NULL
        AND master_metadata_album_artist_name IS NOT NULL
    GROUP BY 1, 2""")

SKIP_RATE_BY_PREVIOUS_PLAY = with_all_plays_cte(f"""
    SELECT previous_reason, coalesce(previous_artist = artist, false) AS same_artist, {SKIP_AGGREGATES}
    FROM (
        SELECT source, reason_end, master_metadata_album_artist_name AS artist,
            lag(reason_end) OVER session AS previous_reason,
            lag(artist) OVER session AS previous_artist
        FROM {_PLAYS_WITH_SESSIONS} WHERE username IS NOT NULL
        WINDOW session AS (PARTITION BY username, session_id ORDER BY session_pos))
    WHERE source = 'train' AND previous_reason IS NOT NULL GROUP BY 1, 2""")

LABELED_GAPS = with_all_plays_cte(
    f"""
    SELECT *, {TARGET} AS target FROM {_PLAYS_WITH_SESSIONS} WHERE reason_end IS NOT NULL"""
)

GAP_ROC_CURVE = f"""
    SELECT DISTINCT (ts_diff * 1e6)::BIGINT AS gap_micros,
        (sum(target) OVER up_to)::BIGINT AS true_positives,
        (sum(1 - target) OVER up_to)::BIGINT AS false_positives,
        sum(target) OVER up_to / nullif(sum(target) OVER (), 0) AS tpr,
        sum(1 - target) OVER up_to / nullif(sum(1 - target) OVER (), 0) AS fpr,
        sum(target) OVER up_to / count(*) OVER up_to AS precision
    FROM ({LABELED_GAPS}) WINDOW up_to AS (ORDER BY ts_diff)"""
