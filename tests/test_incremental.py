"""Incremental updates must be idempotent, recover from failures, and match a full recomputation."""

import re
from datetime import date

import pytest

from earshot.incremental import merges
from earshot.incremental.derived import ArtistTotals, DailyRollup, SequenceFeatures
from earshot.plans import updates
from earshot.schemas import ARTIST, USER
from earshot.storage.tables import AppendTable
from tests.helpers import (
    assert_same_rows,
    at,
    collect_by_key,
    fail_after,
    count_scanned_files,
    frame,
    get_physical_plan,
    run_sql,
    find_reference_sql,
)

SECONDS_PER_DAY = 86_400
PLAYS = [
    {"obs_id": 1, USER: "ana", "ts": at(0), ARTIST: "X", "reason_end": "fwdbtn"},
    {"obs_id": 2, USER: "ana", "ts": at(3000), ARTIST: "X"},
    {"obs_id": 3, USER: "bo", "ts": at(SECONDS_PER_DAY), ARTIST: "Y"},
    {"obs_id": 4, USER: "cy", "ts": at(2 * SECONDS_PER_DAY), ARTIST: "Z"},
]


def make_derived_table(spark, base_dir, table_cls):
    log = merges.play_log(spark, str(base_dir / "log"), part=table_cls.log_part())
    log.replace(frame(spark, PLAYS))
    derived = table_cls(log, str(base_dir / "derived"))
    derived.refresh()
    return derived


def apply_and_refresh(derived, *plays):
    merges.merge_export(derived.log, frame(derived.log.spark, plays))
    derived.refresh()


@pytest.mark.parametrize(
    "query",
    [
        updates.upsert_play_log,
        updates.upsert_catalogs,
        updates.incremental_artist_skip_rates,
        updates.daily_skip_rollup,
        updates.incremental_sequence_features,
        updates.extend_category_dictionary,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, query):
    query(spark, awkward_dir, str(tmp_path))
    rerun_df = query(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(awkward_dir, find_reference_sql(query)))


def test_totals_apply_pending_merges_and_drop_artists_without_plays(spark, tmp_path):
    totals = make_derived_table(spark, tmp_path, ArtistTotals)
    merges.merge_export(totals.log, frame(spark, [PLAYS[2] | {ARTIST: "Passing"}]))
    apply_and_refresh(totals, PLAYS[2] | {ARTIST: "X", "reason_end": "unknown"})
    totals.refresh()
    assert collect_by_key(totals.table.read(), "artist", "plays", "skips") == {
        "X": (3, 2),
        "Z": (1, 0),
    }


def test_replacing_log_triggers_full_recompute(spark, tmp_path):
    totals = make_derived_table(spark, tmp_path, ArtistTotals)
    totals.log.replace(frame(spark, PLAYS[3:]))
    totals.refresh()
    assert collect_by_key(totals.table.read(), "artist", "plays") == {"Z": 1}


def test_rollup_drops_empty_day_without_modifying_existing_files(spark, tmp_path):
    rollup = make_derived_table(spark, tmp_path, DailyRollup)
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("**/play_date=*/part-*")
    }
    apply_and_refresh(rollup, PLAYS[2] | {"ts": at(5)})
    assert collect_by_key(
        rollup.table.read(), "play_date", "users", "plays", "rewritten"
    ) == {
        date(2024, 1, 6): (2, 3, True),
        date(2024, 1, 8): (1, 1, False),
    }
    assert len(mtimes) == 3 and mtimes == {
        path: path.stat().st_mtime_ns for path in mtimes
    }
    changed_partitions = sorted(
        path.name for path in tmp_path.glob("derived/changes/*/play_date=*")
    )
    assert changed_partitions == ["play_date=2024-01-06", "play_date=2024-01-07"]


@pytest.mark.parametrize("kind", [DailyRollup, SequenceFeatures])
def test_reads_only_affected_log_partitions(spark, tmp_path, kind):
    spaced_plays = [
        play | {"ts": at(40 * SECONDS_PER_DAY * play["obs_id"])} for play in PLAYS[1:]
    ]
    log = merges.play_log(spark, str(tmp_path / "log"), part=kind.log_part())
    log.replace(frame(spark, spaced_plays))
    merges.merge_export(
        log,
        frame(
            spark, [spaced_plays[0] | {"obs_id": 3}, spaced_plays[1] | {"obs_id": 2}]
        ),
    )
    plays_df = kind(log, str(tmp_path / "derived")).plays_around(
        frame(spark, spaced_plays[:1])
    )
    assert re.search(r"PartitionFilters: \[[^]]*part", get_physical_plan(plays_df))
    assert (count_scanned_files(plays_df), count_scanned_files(log.read())) == (1, 3)
    assert collect_by_key(plays_df, "obs_id", USER) == {3: "ana"}


def test_feature_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power"):
        fail_after(patch, AppendTable, "append")
        updates.refresh_features_job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, find_reference_sql(updates.refresh_features_job))
    for _ in range(2):
        assert_same_rows(
            updates.refresh_features_job(spark, awkward_dir, str(tmp_path)), expected
        )


def test_late_play_merges_sessions_and_writes_only_changed_rows(spark, tmp_path):
    features = make_derived_table(spark, tmp_path, SequenceFeatures)
    apply_and_refresh(features, {"obs_id": 5, USER: "ana", "ts": at(1500)}, PLAYS[2])
    _, written_df = features.table.changes_since(0)
    assert collect_by_key(
        written_df, "obs_id", "session_id", "session_pos", "session_len"
    ) == {
        1: (0, 1, 3),
        5: (0, 2, 3),
        2: (0, 3, 3),
    }
