"""Tests that each estimate is within its stated error bound of the exact value."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from earshot.plans import estimates, features_sql, loading_sql, sessions_sql
from earshot.reports import sketches
from earshot.schemas import ARTIST, PLAY_CATEGORIES, USER
from tests.helpers import collect_by_key, pairwise_auc, collect_records, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_query_rows(data_dir: str, sql: str, key: str) -> dict:
    groups = defaultdict(list)
    for row in run_sql(data_dir, sql).to_pylist():
        groups[row[key]].append(row)
    return {value: rows for value, rows in groups.items() if value is not None}


def non_null_values(plays: list[dict], column: str) -> list:
    return [play[column] for play in plays if play[column] is not None]


def test_approx_category_cardinalities(spark, data_dir):
    plays_by_source = group_query_rows(data_dir, loading_sql.ALL_PLAYS, "source")
    plays_by_source["all"] = plays_by_source["train"] + plays_by_source["test"]
    actual = collect_records(estimates.approx_category_cardinalities(spark, data_dir))
    assert len({(row["source"], row["column_name"]) for row in actual}) == 3 * len(
        PLAY_CATEGORIES
    )
    for row in actual:
        values = non_null_values(plays_by_source[row["source"]], row["column_name"])
        assert row["non_null"] == len(values)
        assert row["approx_values"] == pytest.approx(len(set(values)), rel=0.03)


def test_approx_artist_reach(spark, data_dir):
    plays_by_artist = group_query_rows(data_dir, loading_sql.TRAINING_PLAYS, ARTIST)
    reach_df = estimates.approx_artist_reach(spark, data_dir)
    actual = collect_by_key(reach_df, "artist", "plays", "listeners", "skippers")
    assert actual.keys() == plays_by_artist.keys()
    for artist, plays in plays_by_artist.items():
        skips = [play for play in plays if play["reason_end"] in ("fwdbtn", "unknown")]
        exact_counts = len(set(non_null_values(plays, USER))), len(
            set(non_null_values(skips, USER))
        )
        assert actual[artist][0] == len(plays)
        assert actual[artist][1:] == pytest.approx(exact_counts, rel=0.03)


def test_approx_frequent_values(spark, data_dir):
    plays = run_sql(data_dir, loading_sql.ALL_PLAYS).to_pylist()
    actual = collect_records(estimates.approx_frequent_values(spark, data_dir))
    for column in sketches.FREQUENT_COLUMNS:
        counts = Counter(non_null_values(plays, column))
        total = counts.total()
        reported = {row["value"]: row for row in actual if row["column_name"] == column}
        assert {
            value for value, n in counts.items() if n >= total / 100
        } <= reported.keys()
        for value, row in reported.items():
            assert row["total"] == total and counts[value] >= total / 200
            assert abs(row["approx_plays"] - counts[value]) <= total / 1000


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_capacity(spark):
    user_expr = "IF(id % 100 = 0, 'one percent', IF(id % 250 = 1, 'rare', string(id)))"
    plays = spark.range(400_000).selectExpr(f"{user_expr} AS username")
    frequent_counts = collect_by_key(
        sketches.frequent_values(plays, [USER]), "value", "approx_plays"
    )
    assert frequent_counts == {"one percent": pytest.approx(4000, abs=400)}
    cardinalities = collect_by_key(
        sketches.category_cardinalities(plays, plays, [USER]), "source", "approx_values"
    )
    assert cardinalities == pytest.approx(
        dict.fromkeys(["train", "test", "all"], 394_402), rel=0.03
    )


def test_approx_gap_quantiles(spark, data_dir):
    plays_by_outcome = group_query_rows(
        data_dir, f"{sessions_sql.LABELED_GAPS} WHERE ts_diff > 0", "reason_end"
    )
    actual = collect_records(estimates.approx_gap_quantiles(spark, data_dir))
    assert len(actual) == len(plays_by_outcome) * len(sketches.GAP_PERCENTILES)
    for row in actual:
        gaps = sorted(non_null_values(plays_by_outcome[row["reason_end"]], "ts_diff"))
        q = row["percentile"] / 100
        assert row["n"] == len(gaps) and row["gap_seconds"] in gaps
        assert bisect.bisect_left(gaps, row["gap_seconds"]) <= math.ceil(
            (q + 0.005) * len(gaps)
        )
        assert bisect.bisect_right(gaps, row["gap_seconds"]) >= math.floor(
            (q - 0.005) * len(gaps)
        )


def test_approx_roc_auc_by_operating_system(spark, data_dir):
    gaps_with_os_sql = (
        f"SELECT *, {features_sql.PLATFORM_OS} AS os FROM ({sessions_sql.LABELED_GAPS})"
    )
    plays_by_os = group_query_rows(data_dir, gaps_with_os_sql, "os")
    auc_df = estimates.approx_roc_auc(spark, data_dir)
    actual = collect_by_key(
        auc_df, "platform_os", "positives", "negatives", "approx_auc"
    )
    assert actual.keys() == plays_by_os.keys()
    for os_name, plays in plays_by_os.items():
        class_counts = Counter(non_null_values(plays, "target"))
        auc = pairwise_auc((-play["ts_diff"], play["target"]) for play in plays)
        assert actual[os_name] == (
            class_counts[1],
            class_counts[0],
            pytest.approx(auc, abs=0.004),
        )
