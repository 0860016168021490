"""Reports on titles as the join key between plays and catalogs, and on alternative keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.enrichment import deduplicate_documents
from earshot.operators.components import connected_components
from earshot.operators.lookup import Lookup, attach
from earshot.operators.reshape import union_all
from earshot.reports.skip_rates import skip_count_aggregates
from earshot.schemas import ARTIST, EPISODE, PLAY_ID, TRACK, USER
from earshot.session import run_concurrently
from earshot.storage.workspace import stage


def title_lookup(track_docs: DataFrame, episode_docs: DataFrame) -> DataFrame:
    """Return the main fields of the document that plays join to, per `kind` and `name`."""
    common_columns = ["name", "file_name", "duration_ms", "explicit"]
    tracks = track_docs.selectExpr(
        "'track' AS kind",
        *common_columns,
        "popularity",
        "album.name AS parent_name",
        "album.release_date",
    )
    episodes = episode_docs.selectExpr(
        "'episode' AS kind", *common_columns, "show.name AS parent_name", "release_date"
    )
    return deduplicate_documents(union_all([tracks, episodes]), "kind", "name").select(
        "kind",
        "name",
        "file_name",
        "n_docs",
        "duration_ms",
        "explicit",
        "popularity",
        "parent_name",
        "release_date",
    )


def find_missing_titles(
    plays: DataFrame, track_docs: DataFrame, episode_docs: DataFrame
) -> DataFrame:
    """Return played titles with no document, with play and user counts and the most frequent URI.

    `uri_in_catalog` distinguishes a spelling mismatch from a document that needs to be fetched.
    """
    documents = track_docs.selectExpr("'track' AS kind", "name", "uri").union(
        episode_docs.selectExpr("'episode' AS kind", "name", "uri")
    )

    def build_catalog_lookup(column: str) -> Lookup:
        values = documents.select("kind", column).distinct()
        return Lookup.of(
            values.withColumn(f"{column}_in_catalog", F.lit(True)), "kind", column
        )

    name_lookup, uri_lookup = run_concurrently(
        plays.sparkSession,
        [lambda: build_catalog_lookup("name"), lambda: build_catalog_lookup("uri")],
    )
    played_titles = plays.selectExpr(
        PLAY_ID,
        USER,
        f"stack(2, 'track', {TRACK}, track_uri, 'episode', {EPISODE}, episode_uri)"
        " AS (kind, name, uri)",
    ).filter("name IS NOT NULL")
    unmatched = attach(played_titles, name_lookup, spread_by=[PLAY_ID]).filter(
        "name_in_catalog IS NULL"
    )
    counts = stage(unmatched.groupBy("kind", "name", "uri", USER).count())
    title_stats = counts.groupBy("kind", "name").agg(
        F.sum("count").alias("plays"), F.count_distinct(USER).alias("users")
    )
    top_uris = (
        counts.filter("uri IS NOT NULL")
        .groupBy("kind", "name", "uri")
        .agg(F.sum("count").alias("count"))
        .groupBy("kind", "name")
        .agg(F.expr("min(struct(-count, uri)).uri AS uri"))
    )
    flagged_uris = attach(top_uris, uri_lookup, spread_by=["name"])
    return (
        title_stats.join(flagged_uris, ["kind", "name"], "left")
        .fillna(False, "uri_in_catalog")
        .select("kind", "name", "plays", "users", "uri", "uri_in_catalog")
    )


def find_ambiguous_titles(plays: DataFrame, track_docs: DataFrame) -> DataFrame:
    """For each title with multiple documents, count plays joined to a different URI or artist."""
    documents = track_docs.selectExpr(
        "name", "file_name", "uri", "artists.name AS performers"
    )
    ambiguous_lookup = Lookup.of(
        deduplicate_documents(documents, "name").filter("n_docs > 1"), "name"
    )
    play_counts = plays.groupBy(F.col(TRACK).alias("name"), "track_uri", ARTIST).count()
    artist_mismatch = (
        f"{ARTIST} IS NOT NULL AND array_contains(performers, {ARTIST}) IS NOT TRUE"
    )
    mismatch_counts = (
        attach(play_counts, ambiguous_lookup, spread_by=["track_uri", ARTIST])
        .filter("n_docs IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr("sum(count) AS plays"),
            F.expr("sum(IF(track_uri != uri, count, 0)) AS other_uri_plays"),
            F.expr(f"sum(IF({artist_mismatch}, count, 0)) AS other_artist_plays"),
        )
    )
    titles = ambiguous_lookup.rows.selectExpr(
        "name", "file_name AS chosen_file", "n_docs"
    )
    return titles.join(mismatch_counts, "name", "left").fillna(0)


def assign_song_ids(track_docs: DataFrame) -> DataFrame:
    """Return `file_name`, `uri` and a `song` ID shared by all releases of the same song.

    Two documents match if they share an ISRC, or both title and primary artist. Matches are
    transitive. Each document is linked only to the first document for each of its two match keys,
    which yields the same connected components as linking all pairs.
    """
    match_keys = track_docs.selectExpr(
        "file_name",
        "uri",
        "nullif(external_ids.isrc, '') AS isrc",
        "nullif(name, '') AS title",
        "nullif(get(artists.id, 0), '') AS artist_id",
    )

    def build_first_file_lookup(output_col: str, *keys: str) -> Lookup:
        first_files = (
            match_keys.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.min("file_name").alias(output_col))
        )
        return Lookup.of(first_files, *keys)

    lookups = run_concurrently(
        track_docs.sparkSession,
        [
            lambda: build_first_file_lookup("by_code", "isrc"),
            lambda: build_first_file_lookup("by_title", "title", "artist_id"),
        ],
    )
    linked_docs = stage(
        attach(match_keys, *lookups, spread_by=["file_name"]).selectExpr(
            "file_name",
            "uri",
            "coalesce(by_title, by_code, file_name) AS node",
            "by_code",
        )
    )
    components = connected_components(
        linked_docs.selectExpr("node AS a", "by_code AS b")
    )
    return attach(linked_docs, components, spread_by=["file_name"]).selectExpr(
        "file_name", "uri", "coalesce(component, node) AS song"
    )


def recording_groups(plays: DataFrame, track_docs: DataFrame) -> DataFrame:
    """Return each track document with its song group's first file, size, plays and skip rate."""
    song_ids = stage(assign_song_ids(track_docs))
    uri_stats = Lookup.of(
        plays.groupBy(F.col("track_uri").alias("uri")).agg(*skip_count_aggregates()),
        "uri",
    )
    releases = song_ids.groupBy("song", "uri").agg(
        F.min("file_name").alias("first_file"), F.count("*").alias("documents")
    )
    song_stats = (
        attach(releases, uri_stats, spread_by=["song"])
        .groupBy("song")
        .agg(
            F.expr("min(first_file) AS group_file"),
            F.expr("sum(documents) AS group_size"),
            F.expr("zeroifnull(sum(plays)) AS group_plays"),
            F.expr("sum(skips) / sum(plays) AS group_skip_rate"),
        )
    )
    return attach(
        song_ids, Lookup.of(song_stats, "song"), spread_by=["file_name"]
    ).drop("song", "uri")
