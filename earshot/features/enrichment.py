"""Join plays to the catalogs by title or URI.

Neither join key is unique, so each catalog is first deduplicated to one document per key, keeping
the lowest file name. The join never drops or duplicates plays, and null keys never match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.lookup import Lookup, attach, attach_related
from earshot.operators.selection import first_per_key
from earshot.schemas import EPISODE, PLAY_ID, TRACK
from earshot.session import run_concurrently


@dataclass(frozen=True)
class CatalogJoinKey:
    """The catalog field to join on, and the corresponding play columns for tracks and episodes."""

    field: str
    track_column: str
    episode_column: str


TITLE_JOIN_KEY = CatalogJoinKey("name", TRACK, EPISODE)
URI_JOIN_KEY = CatalogJoinKey("uri", "track_uri", "episode_uri")


def deduplicate_documents(documents: DataFrame, *keys: str) -> DataFrame:
    """Keep the row with the lowest `file_name` per non-null key, with the row count as `n_docs`."""
    return first_per_key(
        documents.dropna(subset=keys), keys, "file_name", count_as="n_docs"
    )


@dataclass(frozen=True)
class Catalogs:
    """The track and episode catalogs as lookup tables for enriching plays."""

    tracks: Lookup
    episodes: Lookup

    @classmethod
    def of(
        cls,
        tracks: DataFrame,
        episodes: DataFrame,
        columns: Sequence[str],
        join_key: CatalogJoinKey = TITLE_JOIN_KEY,
    ) -> "Catalogs":
        """Build lookup tables that provide `columns` from the flattened catalogs.

        Besides catalog fields, `columns` may include `track_file` and `episode_file`, the file
        names of the matched documents.
        """

        def build_lookup(catalog: DataFrame, kind: str, key: str) -> Lookup:
            catalog_with_file = catalog.withColumn(f"{kind}_file", F.col("file_name"))
            selected_cols = [
                name for name in columns if name in catalog_with_file.columns
            ]
            keyed_df = catalog_with_file.select(
                F.col(join_key.field).alias(key), "file_name", *selected_cols
            )
            return Lookup.of(
                deduplicate_documents(keyed_df, key).select(key, *selected_cols), key
            )

        tasks = (
            partial(build_lookup, tracks, "track", join_key.track_column),
            partial(build_lookup, episodes, "episode", join_key.episode_column),
        )
        return cls(*run_concurrently(tracks.sparkSession, tasks))

    def enrich(
        self, plays: DataFrame, *extra_lookups: Lookup, source: DataFrame | None = None
    ) -> DataFrame:
        """Add the catalog columns. Shared columns use the track value, else the episode value.

        Other lookups keyed by content may be passed as `extra_lookups`; the plays are shuffled at
        most once for all of them. `source` is forwarded to `attach_related`.
        """
        join_fn = partial(
            attach_related, plays, *extra_lookups, spread_by=[PLAY_ID], source=source
        )
        return self._join(join_fn)

    def enrich_totals(self, totals: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Like `enrich`, but for plays already aggregated by content."""
        return self._join(partial(attach, totals, spread_by=spread_by))

    def _join(self, join_fn: Callable[[Lookup, Lookup], DataFrame]) -> DataFrame:
        track_cols = self.tracks.rows.columns
        episode_cols = self.episodes.rows.columns
        fallback_cols = {
            name: f"{name}_episode" for name in episode_cols if name in track_cols
        }
        episodes = replace(
            self.episodes, rows=self.episodes.rows.withColumnsRenamed(fallback_cols)
        )
        coalesced_cols = {
            name: F.coalesce(name, fallback) for name, fallback in fallback_cols.items()
        }
        return (
            join_fn(episodes, self.tracks)
            .withColumns(coalesced_cols)
            .drop(*fallback_cols.values())
        )
