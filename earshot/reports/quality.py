"""Data quality checks for the stored play logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.enrichment import Catalogs
from earshot.functions.clock import (
    MAX_EPOCH_SECONDS,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
)
from earshot.operators.ordered import max_preceding, scan_ordered_groups
from earshot.operators.reshape import null_counts
from earshot.schemas import EPISODE, FLAGS, PLAY_COLUMNS, PLAY_ID, TRACK, USER
from earshot.sources.catalogs import EPISODES, TRACKS, CatalogKind

# A play is late if its event time is more than this far behind that of a previously logged play.
LATE_AFTER_SECONDS = SECONDS_PER_DAY

# Row-level quality rules. Each predicate is true for a violation.
ROW_RULES = {
    "null_ts": "ts IS NULL",
    "null_username": f"{USER} IS NULL",
    "null_flag": " OR ".join(f"{flag} IS NULL" for flag in FLAGS),
    "no_content": f"coalesce({TRACK}, {EPISODE}, audiobook_title) IS NULL",
    "track_and_episode": f"{TRACK} IS NOT NULL AND {EPISODE} IS NOT NULL",
    "epoch_out_of_range": (
        f"offline_timestamp NOT BETWEEN -{MAX_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
    ),
}


def count_rule_violations(plays: DataFrame) -> DataFrame:
    """Count the `violations` of each `rule` among the `total` plays of one log.

    Checks the `ROW_RULES`, `repeated_play` (a duplicate of an earlier play under a new id) and
    `late_play`. Duplicates are detected by a SHA-256 hash of all columns except the id, which
    avoids shuffling the string columns.
    """
    payload = F.struct(F.unix_micros("ts"), *plays.drop(PLAY_ID, "ts").columns)
    row_hash = F.unhex(F.sha2(F.to_json(payload), 256))
    violation_flags = [F.expr(rule).alias(name) for name, rule in ROW_RULES.items()]
    counts_by_hash = plays.groupBy(row_hash, *violation_flags).count()
    violation_counts = counts_by_hash.selectExpr(
        "zeroifnull(sum(count)) AS total",
        "zeroifnull(sum(count - 1)) AS repeated_play",
        *[f"zeroifnull(sum(IF({name}, count, 0))) AS {name}" for name in ROW_RULES],
    )
    event_times = plays.filter("ts IS NOT NULL").selectExpr(
        PLAY_ID, "unix_micros(ts) AS micros"
    )
    late_count = scan_ordered_groups(
        event_times, [], [PLAY_ID], {"latest": max_preceding("micros")}
    ).selectExpr(
        f"count_if(micros < latest - {LATE_AFTER_SECONDS * MICROS_PER_SECOND})"
    )
    wide_df = violation_counts.withColumn("late_play", late_count.scalar())
    return wide_df.unpivot("total", None, "rule", "violations").select(
        "rule", "violations", "total"
    )


def enriched_null_counts(
    plays: DataFrame, tracks: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Count the nulls in each column of the plays enriched with both flattened catalogs.

    To avoid joining individual plays, the catalogs are reduced to non-null flags and joined to
    play counts per title.
    """

    def to_non_null_flags(catalog: DataFrame, kind: CatalogKind) -> DataFrame:
        flags = [f"IF({name} IS NULL, NULL, true) AS {name}" for name in kind.fields]
        return catalog.selectExpr("file_name", "name", *flags)

    fields = list(dict.fromkeys([*TRACKS.fields, *EPISODES.fields]))
    catalogs = Catalogs.of(
        to_non_null_flags(tracks, TRACKS), to_non_null_flags(episodes, EPISODES), fields
    )
    title_counts = catalogs.enrich_totals(
        plays.groupBy(TRACK, EPISODE).count(), [TRACK, EPISODE]
    )
    catalog_null_counts = null_counts(title_counts.drop(TRACK, EPISODE), weight="count")
    return null_counts(plays.select(*PLAY_COLUMNS)).union(catalog_null_counts)
