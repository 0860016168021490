"""DuckDB reference SQL for the feature and split queries."""

from collections.abc import Sequence

from earshot.features.dictionary import ALL_CATEGORIES
from earshot.features.table import SCALAR_FEATURES
from earshot.plans.loading_sql import ALL_PLAYS, TARGET
from earshot.reports.splits import NUMERIC_FEATURES

# The fragments below read from a `plays` table, which the enclosing query must define.

LOCAL_TIMES = """
    SELECT obs_id, local_ts, hour(local_ts)::INT AS hour,
        (isodow(local_ts) - 1)::INT AS day_of_week,
        CASE WHEN isodow(local_ts) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
        CASE WHEN hour(local_ts) BETWEEN 6 AND 11 THEN 'morning'
            WHEN hour(local_ts) BETWEEN 12 AND 14 THEN 'noon'
            WHEN hour(local_ts) BETWEEN 15 AND 19 THEN 'afternoon' ELSE 'night' END AS time_of_day
    FROM (
        SELECT obs_id, ts + to_hours(CASE
            WHEN conn_country IN ('CR', 'MX') THEN -6
            WHEN conn_country IN ('CO', 'JM', 'PA', 'PE', 'US') THEN -5
            WHEN conn_country = 'PY' THEN -4
            WHEN conn_country IN ('AR', 'BR', 'CL', 'UY') THEN -3
            WHEN conn_country IN ('AL', 'AT', 'BE', 'CH', 'CZ', 'DE', 'DK', 'ES', 'FR', 'HR', 'IT',
                'LU', 'MT', 'NL', 'NO', 'SK') THEN 1
            WHEN conn_country IN ('BG', 'EE', 'FI', 'GR', 'LT', 'LV', 'RO', 'ZA') THEN 2
            WHEN conn_country = 'RU' THEN 3
            WHEN conn_country = 'GE' THEN 4
            WHEN conn_country IN ('SG', 'TW') THEN 8
            WHEN conn_country = 'AU' THEN 10
            ELSE 0 END) AS local_ts
        FROM plays)"""

PLATFORM_OS = r"""
    replace(lower(nullif(regexp_extract(platform, '[^\t-\r\x85\pZ]+'), '')),
        'webplayer', 'web_player')"""
OS_VOCABULARY = f"""
    SELECT list(name ORDER BY name NULLS LAST) AS vocabulary
    FROM (SELECT DISTINCT {PLATFORM_OS} AS name FROM plays)"""
OS_ONE_HOT = f"""
    SELECT obs_id, platform_os, 'platform_os_' || coalesce(platform_os, 'nan') AS hot_column,
        [(name IS NOT DISTINCT FROM platform_os)::INT FOR name IN vocabulary] AS platform_os_onehot
    FROM (SELECT obs_id, {PLATFORM_OS} AS platform_os, ({OS_VOCABULARY}) AS vocabulary FROM plays)"""

DAYPART_COUNTS = """
    count(*) FILTER (time_of_day = 'morning') AS count_morning,
    count(*) FILTER (time_of_day = 'noon') AS count_noon,
    count(*) FILTER (time_of_day = 'afternoon') AS count_afternoon,
    count(*) FILTER (time_of_day = 'night') AS count_night"""
DAYPART_PROFILES = f"""
    SELECT username, {DAYPART_COUNTS} FROM plays JOIN ({LOCAL_TIMES}) USING (obs_id)
    WHERE username IS NOT NULL GROUP BY username"""

_ORDER_BY_TIME = "ORDER BY ts NULLS LAST, obs_id"
SESSIONS = f"""
    WITH gaps AS (
        SELECT obs_id, username, ts, CASE WHEN username IS NULL THEN 0 ELSE coalesce(
            epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY username {_ORDER_BY_TIME})), 0)
        END / 1e6 AS ts_diff
        FROM plays
    ), numbered AS (
        SELECT *, (ts_diff > 1800)::INT AS new_session,
            sum((ts_diff > 1800)::INT) OVER (PARTITION BY username {_ORDER_BY_TIME}) AS number
        FROM gaps
    )
    SELECT obs_id, ts_diff, new_session,
        if(username IS NULL, NULL, number::BIGINT) AS session_id,
        if(username IS NULL, NULL, row_number() OVER (PARTITION BY username, number {_ORDER_BY_TIME}))
            AS session_pos,
        if(username IS NULL, NULL, count(*) OVER (PARTITION BY username, number)) AS session_len
    FROM numbered"""


def repeat_counts_sql(order_by: str = _ORDER_BY_TIME) -> str:
    return f"""
    SELECT obs_id,
        if(username IS NULL, NULL, row_number() OVER (
            PARTITION BY username, master_metadata_track_name {order_by}) - 1) AS user_track_count,
        if(username IS NULL, NULL, row_number() OVER (
            PARTITION BY username, master_metadata_album_artist_name {order_by}) - 1)
            AS user_artist_count
    FROM plays"""


# Plays (`p`) left-joined to tracks (`t`) and episodes (`e`), both deduplicated by title.
JOINED_CATALOGS = """
    plays p
    LEFT JOIN (FROM track_docs QUALIFY file_name = min(file_name) OVER (PARTITION BY name)) t
        ON t.name = p.master_metadata_track_name
    LEFT JOIN (FROM episode_docs QUALIFY file_name = min(file_name) OVER (PARTITION BY name)) e
        ON e.name = p.episode_name"""
_ENRICHED_COLUMNS = """
        obs_id, t.file_name AS track_file, e.file_name AS episode_file,
        coalesce(t.duration_ms, e.duration_ms) AS duration_ms,
        coalesce(t.explicit, e.explicit) AS explicit,
        t.disc_number, t.track_number, t.popularity, t.is_local, t.album.name AS album_name,
        t.album.type AS album_type, t.album.album_type AS album_album_type,
        t.album.total_tracks AS album_total_tracks, t.album.release_date AS album_release_date,
        e.type, e.language, e.release_date_precision, e.is_playable, e."show".name AS show_name,
        e."show".publisher AS show_publisher, e."show".media_type AS show_media_type"""
ENRICHED = f"SELECT {_ENRICHED_COLUMNS} FROM {JOINED_CATALOGS}"

SPLITS = f"""
    SELECT obs_id, CASE
        WHEN reason_end IS NULL THEN 'test'
        WHEN row_number() OVER (PARTITION BY reason_end IS NULL ORDER BY obs_id DESC)
            <= count(reason_end) OVER () // 10 THEN 'valid'
        ELSE 'train' END AS split, {TARGET} AS target
    FROM plays"""


def dictionary(table: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, {name}::VARCHAR AS value,
            row_number() OVER (ORDER BY min(obs_id)) AS code, min(obs_id) AS first_obs_id,
            count(*) AS plays
        FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}""" for name in columns)


def with_all_plays_cte(query: str) -> str:
    return f"WITH plays AS ({ALL_PLAYS}) SELECT * FROM ({query})"


FROM_ENRICHED_PLAYS = (
    f"FROM plays JOIN ({ENRICHED}) USING (obs_id) JOIN ({LOCAL_TIMES}) USING (obs_id)"
)
_FIRST_IDS = ", ".join(
    f"if({name} IS NULL, NULL, min(obs_id) OVER (PARTITION BY {name})) AS first_{name}"
    for name in ALL_CATEGORIES
)
_CODES = ", ".join(
    f"if(first_{name} IS NULL, 0, dense_rank() OVER (ORDER BY first_{name} NULLS LAST))"
    f" AS int_{name}"
    for name in ALL_CATEGORIES
)
_ENCODED = (
    f"SELECT obs_id, {_CODES} FROM (SELECT obs_id, {_FIRST_IDS} {FROM_ENRICHED_PLAYS})"
)

ENRICH_PLAYS = with_all_plays_cte(ENRICHED)
LOCAL_TIME_FEATURES = with_all_plays_cte(LOCAL_TIMES)
PLATFORM_OS_ONE_HOT = with_all_plays_cte(OS_ONE_HOT)
USER_DAYPART_PROFILE = with_all_plays_cte(DAYPART_PROFILES)
SESSION_FEATURES = with_all_plays_cte(SESSIONS)
REPETITION_FEATURES = with_all_plays_cte(repeat_counts_sql())
ORDERED_HOLDOUT = with_all_plays_cte(SPLITS)
ENCODE_CATEGORIES = with_all_plays_cte(_ENCODED)
CATEGORY_DICTIONARY = with_all_plays_cte(
    f"WITH described AS ({FROM_ENRICHED_PLAYS}) {dictionary('described', ALL_CATEGORIES)}"
)

ENRICH_PLAYS_BY_URI = with_all_plays_cte(f"""
    SELECT {_ENRICHED_COLUMNS} FROM plays p
    LEFT JOIN (FROM track_docs QUALIFY file_name = min(file_name) OVER (PARTITION BY uri)) t
        ON t.uri = p.track_uri
    LEFT JOIN (FROM episode_docs QUALIFY file_name = min(file_name) OVER (PARTITION BY uri)) e
        ON e.uri = p.episode_uri""")

_PRECEDING_ROWS_FRAME = (
    f"{_ORDER_BY_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
SKIP_HISTORY_FEATURES = with_all_plays_cte(
    f"""
    SELECT obs_id,
        if(username IS NULL, NULL, coalesce(sum(known) OVER earlier, 0))::BIGINT AS user_skips,
        if(username IS NULL, NULL, avg(known) OVER earlier) AS user_skip_rate,
        if(username IS NULL, NULL, coalesce(sum(known) OVER of_track, 0))::BIGINT
            AS user_track_skips,
        if(username IS NULL, NULL, coalesce(sum(known) OVER of_artist, 0))::BIGINT
            AS user_artist_skips
    FROM (SELECT *, if(split = 'train', target, NULL) AS known FROM ({SPLITS}))
    JOIN plays USING (obs_id)
    WINDOW earlier AS (PARTITION BY username {_PRECEDING_ROWS_FRAME}),
        of_track AS (PARTITION BY username, master_metadata_track_name {_PRECEDING_ROWS_FRAME}),
        of_artist AS (PARTITION BY username, master_metadata_album_artist_name {_PRECEDING_ROWS_FRAME})"""
)

POINT_IN_TIME_FEATURES = with_all_plays_cte(f"""
    WITH known AS (
        SELECT obs_id, username, epoch_us(ts) AS time, time_of_day,
            master_metadata_track_name AS title, master_metadata_album_artist_name AS artist
        FROM plays JOIN ({LOCAL_TIMES}) USING (obs_id)
        WHERE username IS NOT NULL AND ts IS NOT NULL
    ), pairs AS (
        SELECT p.obs_id, e.time_of_day, e.artist, e.title = p.title AS same_title,
            (p.time - e.time) / 1e6 AS age
        FROM known p LEFT JOIN known e
            ON e.username = p.username AND (e.time, e.obs_id) < (p.time, p.obs_id)
    )
    FROM (SELECT obs_id FROM plays) LEFT JOIN (
        SELECT obs_id, {DAYPART_COUNTS.replace("count_", "prior_")},
            count(*) FILTER (age <= 3600) AS plays_1h, count(*) FILTER (age <= 86400) AS plays_24h,
            count(*) FILTER (age <= 604800) AS plays_7d,
            count(DISTINCT artist) FILTER (age <= 604800) AS artists_7d,
            min(age) FILTER (same_title) AS seconds_since_title
        FROM pairs GROUP BY obs_id) USING (obs_id)""")

USER_DAYPART_COUNTS = f"""
    SELECT username, unnest(['morning', 'noon', 'afternoon', 'night']) AS time_of_day,
        unnest([count_morning, count_noon, count_afternoon, count_night]) AS plays
    FROM ({USER_DAYPART_PROFILE})"""

FEATURE_TABLE = with_all_plays_cte(f"""
    SELECT obs_id, target, is_test, {", ".join(SCALAR_FEATURES)}, platform_os_onehot
    FROM (SELECT *, {TARGET} AS target, reason_end IS NULL AS is_test {FROM_ENRICHED_PLAYS})
    JOIN ({SESSIONS}) USING (obs_id)
    JOIN ({repeat_counts_sql()}) USING (obs_id)
    JOIN ({_ENCODED}) USING (obs_id)
    JOIN ({OS_ONE_HOT}) USING (obs_id)
    LEFT JOIN ({DAYPART_PROFILES}) USING (username)""")

_SPLIT_FEATURES = f"({FEATURE_TABLE}) JOIN ({ORDERED_HOLDOUT}) USING (obs_id, target)"
_VECTOR_ELEMENTS = ", ".join(
    f"coalesce({name}::DOUBLE, -1)" for name in sorted(SCALAR_FEATURES)
)

MODEL_MATRIX = f"""
    SELECT obs_id, split, if(split = 'test', NULL, target) AS label,
        [{_VECTOR_ELEMENTS}] || platform_os_onehot::DOUBLE[] AS features
    FROM {_SPLIT_FEATURES}"""

SPLIT_SUMMARY = with_all_plays_cte(f"""
    WITH assigned AS (FROM plays JOIN ({SPLITS}) USING (obs_id))
    SELECT split, count(*) AS plays, if(split = 'test', NULL, avg(target)) AS target_rate,
        min(obs_id) AS min_obs_id, max(obs_id) AS max_obs_id, min(ts) AS first_ts,
        max(ts) AS last_ts, count(DISTINCT username) AS users,
        count(DISTINCT username) FILTER (seen IS NULL) AS unseen_users
    FROM assigned
    LEFT JOIN (SELECT DISTINCT username, 1 AS seen FROM assigned WHERE split = 'train')
        USING (username)
    GROUP BY split""")

_FEATURE_VALUES = f"""
    SELECT split, target, unnest({list(NUMERIC_FEATURES)}) AS feature,
        unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS x
    FROM {_SPLIT_FEATURES}"""

FEATURE_SUMMARY_BY_SPLIT = f"""
    SELECT split, feature, count(x) AS n, count(*) - count(x) AS nulls, avg(x) AS mean,
        stddev_samp(x) AS stddev, min(x) AS minimum, median(x) AS median, max(x) AS maximum
    FROM ({_FEATURE_VALUES}) GROUP BY split, feature"""

FEATURE_DRIFT = f"""
    WITH ranked AS (
        SELECT split, feature, x, (split = 'train' AND x IS NOT NULL)::INT AS in_train,
            sum(in_train) OVER (PARTITION BY feature ORDER BY x)
                - sum(in_train) OVER (PARTITION BY feature, x) AS below,
            sum(in_train) OVER (PARTITION BY feature) AS size
        FROM ({_FEATURE_VALUES})
    ), cells AS (
        SELECT split, feature, if(x IS NULL, -1, least(10 * below // greatest(size, 1), 9)) AS bin,
            count(*) AS n
        FROM ranked GROUP BY ALL
    ), shares AS (
        SELECT split, feature, bin, coalesce(n, 0) AS plays,
            (plays + 0.5) / sum(plays + 0.5) OVER (PARTITION BY split, feature) AS share
        FROM (SELECT DISTINCT split, feature FROM cells)
        JOIN (SELECT DISTINCT feature, bin FROM cells) USING (feature)
        LEFT JOIN cells USING (split, feature, bin)
    )
    SELECT s.split, feature, sum(s.plays)::BIGINT AS n,
        sum((s.share - t.share) * ln(s.share / t.share)) AS psi
    FROM shares s JOIN shares t USING (feature, bin)
    WHERE s.split != 'train' AND t.split = 'train' GROUP BY ALL"""

# Compute the AUC from the Mann-Whitney U statistic, using average ranks for ties.
ROC_AUC_BY_FEATURE = f"""
    SELECT split, feature, count(x) FILTER (target = 1) AS positives,
        count(x) FILTER (target = 0) AS negatives,
        (sum(place) FILTER (target = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY split, feature ORDER BY x NULLS LAST)
            + (count(*) OVER (PARTITION BY split, feature, x) - 1) / 2 AS place
        FROM ({_FEATURE_VALUES}) WHERE split != 'test')
    GROUP BY split, feature"""
