"""Skip rates by user, content and context. Unlabeled plays count as plays but not as skips."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.features.context import add_local_time, add_platform_os
from earshot.features.enrichment import Catalogs
from earshot.functions import labels
from earshot.functions.clock import utc_hour
from earshot.operators import association
from earshot.operators.distribution import Distribution
from earshot.operators.ordered import with_row_number
from earshot.operators.selection import top_k_by_score
from earshot.schemas import ARTIST, EPISODE, PLAY_CATEGORIES, TRACK, USER
from earshot.storage.workspace import stage

TOP_ARTISTS = 10
TOP_PLATFORMS = 5
HISTOGRAM_BINS = 20
DENSITY_POINTS = 200

# The z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

# The columns whose pairwise association is reported. All but the first are binary.
ASSOCIATED_COLUMNS = ("platform", "offline", "incognito_mode", "shuffle", "skipped")
ASSOCIATED_PAIRS = tuple(combinations(ASSOCIATED_COLUMNS, 2))
PLATFORM_PIVOT_COLUMNS = (
    *[
        f"{flag}_{value}"
        for flag in ASSOCIATED_COLUMNS[1:-1]
        for value in ("false", "true")
    ],
    "skipped_0",
    "skipped_1",
)

# The bucketing expression for each catalog trait. Missing or invalid values evaluate to null.
_TRAIT_BUCKETS = {
    "popularity": "popularity - pmod(popularity, 10)",
    "minutes": "(duration_ms - pmod(duration_ms, 60000)) DIV 60000",
    "explicit": "explicit",
    "decade": "int(regexp_substr(album_release_date, '^(?!0000)[0-9]{4}')) DIV 10 * 10",
    "language": "language",
}
_TRAIT_COLUMNS = (
    "popularity",
    "duration_ms",
    "explicit",
    "album_release_date",
    "language",
)


def skip_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that count `plays` and `skips` over individual plays."""
    return [F.count("*").alias("plays"), F.sum(labels.skipped()).alias("skips")]


def skip_count_rollups() -> list[Column]:
    """Return the aggregate expressions that sum pre-aggregated `plays` and `skips`."""
    return [F.sum("plays").alias("plays"), F.sum("skips").alias("skips")]


def with_skip_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("skip_rate", F.expr("skips / plays"))


def skip_rates(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `plays`, `skips` and `skip_rate` for each combination of non-null keys."""
    return with_skip_rate(plays.groupBy(*keys).agg(*skip_count_aggregates()).dropna())


def label_distribution(plays: DataFrame) -> DataFrame:
    """Return the count and `share` of plays for each observed value of `skipped`."""
    totals = plays.agg(*skip_count_aggregates()).withColumnRenamed("plays", "total")
    label_counts = totals.selectExpr(
        "stack(2, 0, total - skips, 1, skips) AS (skipped, plays)", "total"
    )
    return label_counts.filter("plays > 0").selectExpr(
        "skipped", "plays", "plays / total AS share"
    )


def skip_rates_by_artist(plays: DataFrame) -> DataFrame:
    return skip_rates(plays, F.col(ARTIST).alias("artist"))


def top_artists(plays: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """Return the top `k` artists by skip rate, with no minimum play count."""
    ranked = top_k_by_score(skip_rates_by_artist(plays), "skip_rate", "artist", k)
    return ranked.select("artist", "rank", "plays", "skips", "skip_rate")


def top_artists_by_wilson_bound(plays: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """Return the top `k` artists by their skip rate's 95% Wilson (1927) score lower bound."""
    z_squared = CONFIDENCE_Z**2
    adjusted_stddev = F.sqrt(F.expr("skips * (1 - skip_rate)") + z_squared / 4)
    numerator = F.col("skips") + z_squared / 2 - CONFIDENCE_Z * adjusted_stddev
    lower_bound = F.when(F.col("skips") == 0, 0.0).otherwise(
        numerator / (F.col("plays") + z_squared)
    )
    scored = skip_rates_by_artist(plays).withColumn("lower_bound", lower_bound)
    ranked = top_k_by_score(scored, "lower_bound", "artist", k)
    return ranked.select("artist", "rank", "plays", "skips", "skip_rate", "lower_bound")


def by_hour(plays: DataFrame) -> DataFrame:
    """Compute skip rates by hour of day in UTC, not the user's local time."""
    return skip_rates(plays, utc_hour("ts").alias("hour"))


def by_shuffle(plays: DataFrame) -> DataFrame:
    return skip_rates(plays, "shuffle")


def skip_rates_by_user(plays: DataFrame) -> DataFrame:
    return skip_rates(plays, USER)


def user_skip_rate_distribution(plays: DataFrame) -> Distribution:
    """Return the distribution of per-user skip rates, weighting all users equally."""
    return Distribution.of(skip_rates_by_user(plays), "skip_rate")


def rate_histogram(rates: Distribution, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return rates.histogram(bins).withColumnRenamed("n", "users")


def rate_density(rates: Distribution, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return rates.density(DENSITY_POINTS, bins)


def platform_counts(plays: DataFrame, top: int = TOP_PLATFORMS) -> DataFrame:
    """Return `plays` and `rank` per raw platform string, with `is_top` flagging the most common."""
    counts = stage(
        skip_rates(plays, "platform").selectExpr("platform", "plays", "-plays AS fewer")
    )
    ranked = with_row_number(counts, "rank", [], ["fewer", "platform"])
    return ranked.selectExpr("platform", "plays", "rank", f"rank <= {top} AS is_top")


def filter_to_top_platforms(
    df: DataFrame, top: int = TOP_PLATFORMS, weight: str | None = None
) -> DataFrame:
    """Filter to the `top` most common platforms. For aggregated rows, `weight` names the count."""
    totals = (
        df.filter("platform IS NOT NULL")
        .groupBy("platform")
        .agg(F.sum(weight or F.lit(1)).alias("total"))
    )
    top_platforms = totals.orderBy(F.desc("total"), "platform").limit(top)
    return df.join(F.broadcast(top_platforms), "platform", "left_semi").select(
        *df.columns
    )


def by_platform_hour(plays: DataFrame, top: int = TOP_PLATFORMS) -> DataFrame:
    """Compute skip rates by UTC hour for the `top` most common platforms, scanning plays once."""
    hourly_counts = stage(
        plays.groupBy("platform", utc_hour("ts").alias("hour")).agg(
            *skip_count_aggregates()
        )
    )
    return with_skip_rate(
        filter_to_top_platforms(hourly_counts, top, weight="plays").dropna()
    )


def skip_rates_by_catalog_traits(
    plays: DataFrame, tracks: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Compute skip rates by catalog `trait` and `bucket`, aggregating by title before the join."""
    title_counts = plays.groupBy(TRACK, EPISODE).agg(*skip_count_aggregates())
    catalogs = Catalogs.of(tracks, episodes, _TRAIT_COLUMNS)
    bucket_columns = [
        F.expr(f"coalesce(string({bucket_sql}), 'unknown') AS {trait}")
        for trait, bucket_sql in _TRAIT_BUCKETS.items()
    ]
    enriched = catalogs.enrich_totals(stage(title_counts), spread_by=[TRACK, EPISODE])
    long_df = enriched.unpivot(["plays", "skips"], bucket_columns, "trait", "bucket")
    return with_skip_rate(long_df.groupBy("trait", "bucket").agg(*skip_count_rollups()))


def build_skip_rate_cube(plays: DataFrame) -> DataFrame:
    """Build a skip rate cube over operating system, local weekday, time of day and shuffle mode.

    `rolled_up` is the grouping id, with one bit set per aggregated dimension. Plays are
    pre-aggregated per user and cell, so the 16 grouping sets expand counts rather than raw plays.
    """
    dimensions = ["platform_os", "day_of_week", "time_of_day", "shuffle"]
    base_counts = (
        add_local_time(plays)
        .groupBy("platform", *dimensions[1:], USER)
        .agg(*skip_count_aggregates())
    )
    user_counts = (
        add_platform_os(base_counts)
        .groupingSets(
            [
                [*subset, USER]
                for size in range(5)
                for subset in combinations(dimensions, size)
            ],
            USER,
            *dimensions,
        )
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *skip_count_rollups())
    )
    grouped = user_counts.groupBy("rolled_up", *dimensions)
    return with_skip_rate(
        grouped.agg(F.count(USER).alias("users"), *skip_count_rollups())
    )


def _count_contingency_cells(plays: DataFrame) -> DataFrame:
    joint_counts = (
        plays.withColumn("skipped", labels.skipped())
        .groupBy(*ASSOCIATED_COLUMNS)
        .count()
    )
    return association.build_contingency_tables(
        joint_counts, ASSOCIATED_PAIRS, weight="count"
    )


def contingency_tables(plays: DataFrame) -> DataFrame:
    """Return the contingency table of each of the `ASSOCIATED_PAIRS`, including empty cells."""
    return association.fill_empty_cells(stage(_count_contingency_cells(plays)))


def pair_statistics(plays: DataFrame) -> DataFrame:
    """Compute chi-square and Cramer's V for each of the `ASSOCIATED_PAIRS`."""
    return association.compute_association_statistics(
        _count_contingency_cells(plays), ASSOCIATED_PAIRS
    )


def cramers_v_matrix(plays: DataFrame) -> DataFrame:
    return association.build_association_matrix(
        pair_statistics(plays), ASSOCIATED_COLUMNS
    )


def build_association_pivots(plays: DataFrame) -> dict[str, DataFrame]:
    """Build the association pivot tables, keyed by name.

    Includes a crosstab per pair, the `cramers_v` matrix and a combined `platform` crosstab.
    """
    cells = stage(_count_contingency_cells(plays))
    # Safe to collect: one row per pair, each with at most two values.
    pair_rows = (
        cells.groupBy("column_a", "column_b").agg(F.collect_set("value_b")).collect()
    )
    pivot_values = {(a, b): sorted(values) for a, b, values in pair_rows}

    def build_crosstab(a: str, b: str) -> DataFrame:
        pair_cells = cells.filter((F.col("column_a") == a) & (F.col("column_b") == b))
        wide_df = association.pivot_contingency_table(
            pair_cells, pivot_values.get((a, b), [])
        )
        return wide_df.withColumnRenamed("value_a", a)

    statistics = association.compute_association_statistics(cells, ASSOCIATED_PAIRS)
    sort_key = F.array_position(F.lit(list(ASSOCIATED_COLUMNS)), F.col("column_name"))
    matrix = (
        association.build_association_matrix(statistics, ASSOCIATED_COLUMNS)
        .groupBy(F.col("column_a").alias("column_name"))
        .pivot("column_b", list(ASSOCIATED_COLUMNS))
        .max("cramers_v")
        .coalesce(1)
        .sortWithinPartitions(sort_key)
    )
    platform_cells = cells.filter("column_a = 'platform'").withColumn(
        "value_b", F.concat_ws("_", "column_b", "value_b")
    )
    platform_pivot = association.pivot_contingency_table(
        platform_cells, PLATFORM_PIVOT_COLUMNS
    )
    return {f"{a}_by_{b}": build_crosstab(a, b) for a, b in ASSOCIATED_PAIRS} | {
        "cramers_v": matrix,
        "platform": platform_pivot.withColumnRenamed("value_a", "platform"),
    }


def target_association(plays: DataFrame) -> DataFrame:
    """Measure each categorical column's association with the target, over the labeled plays."""
    pairs = [(name, "target") for name in PLAY_CATEGORIES]
    labeled = plays.filter(labels.is_labeled()).withColumn("target", labels.target())
    cells = association.build_contingency_tables(labeled, pairs)
    return association.compute_association_statistics(cells, pairs).selectExpr(
        "column_a AS column_name", "n", "r AS n_values", "chi_square", "cramers_v"
    )
