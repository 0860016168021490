"""DuckDB SQL for the skip report and its sections."""

from collections.abc import Iterable

from earshot.plans.features_sql import ENRICHED, LOCAL_TIMES, PLATFORM_OS
from earshot.plans.loading_sql import (
    SKIP_AGGREGATES,
    SKIPPED,
    TARGET,
    TRAINING_PLAYS,
    TYPED_LINES,
)
from earshot.reports.skip_rates import ASSOCIATED_COLUMNS, ASSOCIATED_PAIRS
from earshot.schemas import PLAY_CATEGORIES

_UTC_HOUR = "hour(make_timestamp(epoch_us(ts)))::INT"

LABEL_DISTRIBUTION = f"""
    SELECT {SKIPPED} AS skipped, count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
    FROM train_plays GROUP BY skipped"""

SKIP_RATE_BY_ARTIST = f"""
    SELECT master_metadata_album_artist_name AS artist, {SKIP_AGGREGATES}
    FROM train_plays WHERE artist IS NOT NULL GROUP BY artist"""

TOP_ARTISTS_BY_SKIP_RATE = f"""
    SELECT artist, row_number() OVER (ORDER BY skip_rate DESC, artist)::INT AS rank, plays, skips,
        skip_rate
    FROM ({SKIP_RATE_BY_ARTIST}) QUALIFY rank <= 10"""

TOP_ARTISTS_BY_SKIP_CONFIDENCE = f"""
    SELECT artist, row_number() OVER (ORDER BY lower_bound DESC, artist)::INT AS rank, plays, skips,
        skip_rate, lower_bound
    FROM (
        SELECT *, pow(1.96, 2) / plays AS shrink, if(skips = 0, 0,
            (skip_rate + shrink / 2 - sqrt(shrink * (skip_rate * (1 - skip_rate) + shrink / 4)))
                / (1 + shrink)) AS lower_bound
        FROM ({SKIP_RATE_BY_ARTIST}))
    QUALIFY rank <= 10"""

SKIP_RATE_BY_HOUR = f"""
    SELECT {_UTC_HOUR} AS hour, {SKIP_AGGREGATES} FROM train_plays WHERE ts IS NOT NULL GROUP BY 1"""

SKIP_RATE_BY_SHUFFLE = f"""
    SELECT shuffle, {SKIP_AGGREGATES} FROM train_plays WHERE shuffle IS NOT NULL GROUP BY shuffle"""

SKIP_RATE_BY_USER = f"""
    SELECT username, {SKIP_AGGREGATES} FROM train_plays WHERE username IS NOT NULL GROUP BY username"""

USER_SKIP_HISTOGRAM = f"""
    WITH rates AS (
        SELECT skip_rate AS x, if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS margin,
            min(x) OVER () AS lowest, max(x) OVER () AS highest
        FROM ({SKIP_RATE_BY_USER})
    )
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_start,
        lo + (bin + 1) * (hi - lo) / 20 AS bin_end,
        count(*) FILTER (least(19, floor(20 * (x - lo) / (hi - lo))) = bin) AS users
    FROM (
        SELECT x, lowest - margin AS lo, highest + margin AS hi, unnest(range(20)) AS bin
        FROM rates)
    GROUP BY bin, lo, hi"""

USER_SKIP_DENSITY = f"""
    WITH rates AS (
        SELECT skip_rate AS rate, min(rate) OVER () AS lo, max(rate) OVER () AS hi,
            count(*) OVER () AS n, stddev_samp(rate) OVER () * pow(count(*) OVER (), -0.2) AS h
        FROM ({SKIP_RATE_BY_USER})
    ), kernels AS (
        SELECT *, lo + point * (hi - lo) / 199 AS x,
            exp(-pow((x - rate) / h, 2) / 2) / (h * sqrt(2 * pi())) AS kernel
        FROM (SELECT *, unnest(range(200)) AS point FROM rates WHERE lo < hi)
    )
    SELECT point::INT AS point, x, avg(kernel) AS density,
        avg(kernel * n * (hi - lo) / 20) AS scaled_density
    FROM kernels GROUP BY point, x"""

PLATFORM_COUNTS = """
    SELECT *, rank <= 5 AS is_top
    FROM (
        SELECT platform, count(*) AS plays,
            row_number() OVER (ORDER BY count(*) DESC, platform) AS rank
        FROM train_plays WHERE platform IS NOT NULL GROUP BY platform)"""

FILTER_TOP_PLATFORMS = f"""
    SELECT obs_id, ts, username, platform, reason_end FROM ({TRAINING_PLAYS})
    WHERE platform IN (SELECT platform FROM ({PLATFORM_COUNTS}) WHERE is_top)"""

SKIP_RATE_BY_PLATFORM_HOUR = f"""
    SELECT platform, {_UTC_HOUR} AS hour, {SKIP_AGGREGATES} FROM train_plays
    WHERE ts IS NOT NULL AND platform IN (SELECT platform FROM ({PLATFORM_COUNTS}) WHERE is_top)
    GROUP BY 1, 2"""

SKIP_RATE_BY_CATALOG_TRAITS = f"""
    WITH plays AS ({TRAINING_PLAYS})
    SELECT trait, coalesce(bucket, 'unknown') AS bucket, {SKIP_AGGREGATES}
    FROM (
        SELECT reason_end,
            unnest(['popularity', 'minutes', 'explicit', 'decade', 'language']) AS trait,
            unnest([
                (floor(popularity / 10) * 10)::BIGINT::VARCHAR,
                floor(duration_ms / 60000)::BIGINT::VARCHAR,
                explicit::VARCHAR,
                CASE WHEN album_release_date[:4] SIMILAR TO '[0-9]{{4}}'
                        AND album_release_date[:4] != '0000'
                    THEN (album_release_date[:3]::INT * 10)::VARCHAR END,
                language]) AS bucket
        FROM plays JOIN ({ENRICHED}) USING (obs_id))
    GROUP BY 1, 2"""

SKIP_RATE_CUBE = f"""
    WITH plays AS (SELECT *, {PLATFORM_OS} AS platform_os FROM ({TRAINING_PLAYS}))
    SELECT grouping(platform_os, day_of_week, time_of_day, shuffle)::INT AS rolled_up, platform_os,
        day_of_week, time_of_day, shuffle, count(DISTINCT username) AS users, {SKIP_AGGREGATES}
    FROM plays JOIN ({LOCAL_TIMES}) USING (obs_id)
    GROUP BY CUBE (platform_os, day_of_week, time_of_day, shuffle) HAVING count(*) > 0"""


def _contingency_cells_sql(source_sql: str, pairs: Iterable[tuple[str, str]]) -> str:
    """Build SQL for each column pair's contingency table, including zero-count cells."""
    pair_values_sql = " UNION ALL ".join(
        f"""
        SELECT '{a}' AS column_a, '{b}' AS column_b,
            {a}::VARCHAR AS value_a, {b}::VARCHAR AS value_b
        FROM ({source_sql}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in pairs
    )
    return f"""
    WITH observed AS (SELECT *, count(*) AS n FROM ({pair_values_sql}) GROUP BY ALL)
    SELECT column_a, column_b, value_a, value_b, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT column_a, column_b, value_a FROM observed)
    JOIN (SELECT DISTINCT column_a, column_b, value_b FROM observed) USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, value_a, value_b)"""


def _association_statistics_sql(
    source_sql: str, pairs: Iterable[tuple[str, str]]
) -> str:
    """Build SQL for each column pair's chi-square (summed over all cells) and Cramer's V."""
    return f"""
    WITH expected AS (
        SELECT *, count(DISTINCT value_a) OVER pair AS r, count(DISTINCT value_b) OVER pair AS k,
            sum(n) OVER (PARTITION BY column_a, column_b, value_a)
                * sum(n) OVER (PARTITION BY column_a, column_b, value_b) / sum(n) OVER pair AS e
        FROM ({_contingency_cells_sql(source_sql, pairs)}) WINDOW pair AS (PARTITION BY column_a, column_b)
    ), tested AS (
        SELECT column_a, column_b, coalesce(sum(n), 0)::BIGINT AS n, coalesce(max(r), 0) AS r,
            max(k) AS k, coalesce(max((r - 1) * (k - 1)), 0) AS dof,
            coalesce(sum(pow(greatest(abs(n - e) - if(r = 2 AND k = 2, 0.5, 0), 0), 2) / e), 0)
                AS chi_square
        FROM (VALUES {", ".join(map(str, pairs))}) pairs(column_a, column_b)
        LEFT JOIN expected USING (column_a, column_b) GROUP BY column_a, column_b
    )
    SELECT *, CASE WHEN n > 1 THEN sqrt(greatest(0, chi_square / n - dof / (n - 1)) / nullif(
        least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1, 0)) END AS cramers_v
    FROM tested"""


_WITH_SKIPPED = f"SELECT *, {SKIPPED} AS skipped FROM train_plays"
_WITH_TARGET = (
    f"SELECT *, {TARGET} AS target FROM train_plays WHERE reason_end IS NOT NULL"
)
_PAIR_STATISTICS = _association_statistics_sql(_WITH_SKIPPED, ASSOCIATED_PAIRS)

CONTINGENCY_TABLES = _contingency_cells_sql(_WITH_SKIPPED, ASSOCIATED_PAIRS)

CHI_SQUARE_STATISTICS = (
    f"SELECT column_a, column_b, n, dof, chi_square FROM ({_PAIR_STATISTICS})"
)

CRAMERS_V_MATRIX = f"""
    WITH statistics AS ({_PAIR_STATISTICS})
    SELECT column_a, column_b, cramers_v FROM statistics
    UNION ALL SELECT column_b, column_a, cramers_v FROM statistics
    UNION ALL SELECT name, name, 1 FROM unnest({list(ASSOCIATED_COLUMNS)}) names(name)"""

CATEGORY_TARGET_ASSOCIATION = f"""
    SELECT column_a AS column_name, n, r AS n_values, chi_square, cramers_v
    FROM ({_association_statistics_sql(_WITH_TARGET, [(name, "target") for name in PLAY_CATEGORIES])})"""

# The CTE shadows the `train_plays` table, so the queries above run on the parsed log lines.
SKIP_REPORT_JOB = f"""
    WITH train_plays AS MATERIALIZED (
        FROM ({TYPED_LINES})
        WHERE starts_with(file_name, 'train_data') AND has_fields AND obs_id IS NOT NULL
    )
    SELECT 'size' AS section, 'rows' AS item, '' AS sub_item, count(*)::DOUBLE AS value
    FROM train_plays
    UNION ALL SELECT 'label_distribution', skipped::VARCHAR, '', share FROM ({LABEL_DISTRIBUTION})
    UNION ALL SELECT 'top_artists_by_skip_rate', artist, '', skip_rate
    FROM ({TOP_ARTISTS_BY_SKIP_RATE})
    UNION ALL SELECT 'skip_rate_by_hour', hour::VARCHAR, '', skip_rate FROM ({SKIP_RATE_BY_HOUR})
    UNION ALL SELECT 'skip_rate_by_shuffle', shuffle::VARCHAR, '', skip_rate
    FROM ({SKIP_RATE_BY_SHUFFLE})
    UNION ALL SELECT 'user_skip_histogram', bin::VARCHAR, '', users FROM ({USER_SKIP_HISTOGRAM})
    UNION ALL SELECT 'user_skip_density', point::VARCHAR, '', scaled_density
    FROM ({USER_SKIP_DENSITY})
    UNION ALL SELECT 'cramers_v_matrix', column_a, column_b, cramers_v FROM ({CRAMERS_V_MATRIX})
    UNION ALL SELECT 'skip_rate_by_platform_hour', platform, hour::VARCHAR, skip_rate
    FROM ({SKIP_RATE_BY_PLATFORM_HOUR})"""

EXPORT_ASSOCIATION_GRIDS = f"""
    SELECT platform,
        count(*) FILTER (NOT offline) AS offline_false, count(*) FILTER (offline) AS offline_true,
        count(*) FILTER (NOT incognito_mode) AS incognito_mode_false,
        count(*) FILTER (incognito_mode) AS incognito_mode_true,
        count(*) FILTER (NOT shuffle) AS shuffle_false, count(*) FILTER (shuffle) AS shuffle_true,
        count(*) FILTER ({SKIPPED} = 0) AS skipped_0, count(*) FILTER ({SKIPPED} = 1) AS skipped_1
    FROM train_plays WHERE platform IS NOT NULL GROUP BY platform"""
