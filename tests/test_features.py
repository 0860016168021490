"""Tests for feature engineering, covering hand-computed expected values and feature invariants."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from earshot.features import history
from earshot.features.context import add_labels, add_local_time
from earshot.features.dictionary import CategoryDictionary, aggregate_category_values
from earshot.features.enrichment import Catalogs
from earshot.features.holdout import Holdout
from earshot.features.skip_history import SKIP_HISTORY_FEATURES, add_skip_history
from earshot.features.table import (
    ONE_HOT_FEATURE,
    SCALAR_FEATURES,
    OS_INDEX_COLUMN,
    build_features,
)
from earshot.model.inputs import VECTOR, ModelInputs
from earshot.operators.one_hot import OneHot
from earshot.plans import features, features_sql
from earshot.schemas import ARTIST, EPISODE, TRACK, USER
from earshot.session import create_local_df
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.stored import read_all_plays
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    at,
    collect_by_key,
    frame,
    largest_task_share,
    get_physical_plan,
    run_sql,
)

SECONDS_PER_HOUR = 3600


def make_sample_plays(spark):
    columns = "obs_id", USER, "ts", "conn_country", TRACK, ARTIST, EPISODE
    rows = [
        (1, "u2", at(2.5 * SECONDS_PER_HOUR), "AR", "Song B", "X", None),
        (2, "u2", at(3 * SECONDS_PER_HOUR), "AR", "Song A", "X", None),
        (3, "u2", at(3.5 * SECONDS_PER_HOUR + 1), "AR", "Song B", "X", None),
        (4, "u2", at(3.5 * SECONDS_PER_HOUR + 1), "AR", None, None, "Ep 1"),
        (5, "u2", at(9 * SECONDS_PER_HOUR), "AR", None, None, "Ep 2"),
        (6, "u1", at(59 * SECONDS_PER_HOUR), "ES", "Song A", "Y", None),
        (7, "u1", at(63 * SECONDS_PER_HOUR), "JP", "Song C", "Y", "Ep 1"),
        (8, "u1", at(34 * SECONDS_PER_HOUR), "AU", "Song A", "Y", "Ep 1"),
    ]
    return frame(spark, [dict(zip(columns, row)) for row in reversed(rows)])


def test_local_time_features(either_way):
    local_time_df = add_local_time(make_sample_plays(either_way))
    assert collect_by_key(
        local_time_df, "obs_id", "hour", "day_of_week", "is_weekend", "time_of_day"
    ) == {
        1: (23, 4, 0, "night"),
        2: (0, 5, 1, "night"),
        3: (0, 5, 1, "night"),
        4: (0, 5, 1, "night"),
        5: (6, 5, 1, "morning"),
        6: (12, 0, 0, "noon"),
        7: (15, 0, 0, "afternoon"),
        8: (20, 6, 1, "night"),
    }


def test_session_features_and_repeat_counts(either_way):
    sequence_df = history.add_sequence_features(make_sample_plays(either_way))
    assert collect_by_key(
        sequence_df, "obs_id", *history.SESSION_COLUMNS, *history.REPEAT_COUNTS
    ) == {
        1: (0, 0, 0, 1, 2, 0, 0),
        2: (1800, 0, 0, 2, 2, 0, 1),
        3: (1801, 1, 1, 1, 2, 1, 2),
        4: (0, 0, 1, 2, 2, 0, 0),
        5: (19799, 1, 2, 1, 1, 1, 1),
        6: (90000, 1, 1, 1, 1, 1, 1),
        7: (14400, 1, 2, 1, 1, 0, 2),
        8: (0, 0, 0, 1, 1, 0, 0),
    }


def test_skip_history_excludes_current_and_held_out_labels(either_way):
    plays = make_sample_plays(either_way).selectExpr(
        "*",
        "IF(obs_id IN (4, 6), 'valid', 'train') AS split",
        "int(obs_id != 2) AS target",
    )
    assert collect_by_key(
        add_skip_history(plays), "obs_id", *SKIP_HISTORY_FEATURES
    ) == {
        1: (0, None, 0, 0),
        2: (1, 1, 0, 1),
        3: (1, 1 / 2, 1, 1),
        4: (2, 2 / 3, 0, 0),
        5: (2, 2 / 3, 0, 0),
        6: (1, 1, 1, 1),
        7: (1, 1, 0, 1),
        8: (0, None, 0, 0),
    }


def test_history_features_use_one_shuffle_without_skew(spark):
    history_df = history.add_history_features(add_local_time(make_sample_plays(spark)))
    assert get_physical_plan(history_df).count("Exchange") == 1


def test_history_features_shuffle_skewed_user_plays_once(strained):
    plays = frame(
        strained, [{"obs_id": n, USER: "radio", "ts": at(n)} for n in range(640)]
    )
    plan = get_physical_plan(history.add_history_features(add_local_time(plays)))
    post_shuffle_plan, _ = plan.split("Exchange shufflepartitionidpassthrough")
    assert (
        "Exchange" not in post_shuffle_plan and post_shuffle_plan.count("Sort [") == 3
    )


@pytest.mark.parametrize("time_of", [at, lambda _: at(0), lambda _: None])
def test_long_single_title_session_is_distributed_across_tasks(strained, time_of):
    plays = frame(
        strained, [{"obs_id": n, USER: "radio", "ts": time_of(n)} for n in range(640)]
    )
    sequence_df = history.add_sequence_features(plays)
    actual = collect_by_key(
        sequence_df, "obs_id", "session_pos", "session_len", *history.REPEAT_COUNTS
    )
    assert actual == {n: (n + 1, 640, n, n) for n in range(640)}
    assert largest_task_share(sequence_df, "user_artist_count") < 0.2


def test_enrichment_uses_first_document_per_title_and_prefers_tracks_over_episodes(
    spark,
):
    schema = "file_name string, name string, duration_ms bigint"
    tracks = [
        ("2", "Song A", 999),
        ("1", "Song A", 200),
        ("3", "Song C", None),
        ("4", None, 1),
    ]
    episodes = [("1", "Ep 1", 3600), ("2", None, 2)]
    catalogs = Catalogs.of(
        create_local_df(spark, tracks, schema),
        create_local_df(spark, episodes, schema),
        ["duration_ms"],
    )
    durations = collect_by_key(
        catalogs.enrich(make_sample_plays(spark)), "obs_id", "duration_ms"
    )
    assert durations == {
        1: None,
        2: 200,
        3: None,
        4: 3600,
        5: None,
        6: 200,
        7: 3600,
        8: 200,
    }


def test_category_codes_follow_first_appearance_and_are_stable_after_extend(
    spark, tmp_path
):
    plays = make_sample_plays(spark)
    new_plays = frame(
        spark, [{"obs_id": -2, TRACK: "New"}, {"obs_id": -3, TRACK: "Song C"}]
    )
    CategoryDictionary(spark, str(tmp_path)).fit(
        aggregate_category_values(plays, [TRACK])
    )
    dictionary = CategoryDictionary(spark, str(tmp_path))

    def collect_codes():
        encoded_df = dictionary.codes().encode(plays.union(new_plays), [TRACK])
        return collect_by_key(
            encoded_df.select(TRACK, f"int_{TRACK}").distinct(), TRACK, f"int_{TRACK}"
        )

    assert collect_codes() == {None: 0, "Song B": 1, "Song A": 2, "Song C": 3, "New": 0}
    for _ in range(2):
        dictionary.extend(aggregate_category_values(new_plays, [TRACK]))
        assert collect_codes() == {
            None: 0,
            "Song B": 1,
            "Song A": 2,
            "Song C": 3,
            "New": 4,
        }
    assert dictionary.table.read().count() == 4


def test_encodes_high_cardinality_catalog_columns(either_way, tmp_path):
    documents = [(str(n), f"Ep {n}", f"language {n // 2}") for n in range(200)]
    episodes = create_local_df(
        either_way, documents, "file_name string, name string, language string"
    )
    catalogs = Catalogs.of(episodes.drop("language").limit(0), episodes, ["language"])
    plays = frame(either_way, [{"obs_id": n, EPISODE: f"Ep {n}"} for n in range(201)])
    dictionary = CategoryDictionary(either_way, str(tmp_path))
    dictionary.fit(aggregate_category_values(plays, ["language"], catalogs))
    encoded_df = dictionary.codes().encode(plays, ["language"], catalogs)
    assert collect_by_key(encoded_df, "obs_id", "int_language") == {
        n: n // 2 + 1 for n in range(200)
    } | {200: 0}


def test_one_hot_distinguishes_null_from_nan_string_and_encodes_unseen_values_as_zeros(
    spark,
):
    def make_os_df(*values):
        return create_local_df(spark, [[value] for value in values], "os string")

    encoder = OneHot.fit(make_os_df("nan", None, "a.b", "nan"), "os")
    assert encoder.names == ("os_a.b", "os_nan", "os_nan_")
    encoded_df = encoder.encode(make_os_df("a.b", "nan", None, "new"), ["os"])
    expected = {"a.b": [1, 0, 0], "nan": [0, 1, 0], None: [0, 0, 1], "new": [0, 0, 0]}
    round_trip_df = encoder.from_columns(encoder.to_columns(encoded_df))
    assert collect_by_key(encoder.to_array(encoded_df), "os", "os_onehot") == expected
    assert (
        collect_by_key(encoder.to_array(round_trip_df), "os", "os_onehot") == expected
    )
    assert (
        OneHot("os", ("a",)).encode(make_os_df(None), ["os"]).first().os_index is None
    )
    assert encoder.extended(make_os_df("z", "b", "nan")).values == (
        "a.b",
        "nan",
        None,
        "b",
        "z",
    )


def test_one_hot_encodes_high_cardinality_operating_systems(spark, tmp_path):
    plays = [{"obs_id": n, "platform": f"os{n:05} 1.0"} for n in range(20_001)]
    data_dir = awkward_data.write_tables(tmp_path, {"train_plays": plays})
    encoded_df = features.platform_os_one_hot(spark, data_dir)
    names = encoded_df.schema[-1].metadata["names"]
    assert names == [f"platform_os_os{n:05}" for n in range(20_001)]
    actual = collect_by_key(
        encoded_df.filter("obs_id % 5000 = 0"), "obs_id", ONE_HOT_FEATURE
    )
    assert actual == {
        n: [int(i == n) for i in range(20_001)] for n in range(0, 20_001, 5000)
    }

    single_row_df = create_local_df(
        spark, [(None, 20_000)], f"hour int, {OS_INDEX_COLUMN} int"
    )
    vector = (
        ModelInputs(("hour",), tuple(names)).with_vector(single_row_df).first()[VECTOR]
    )
    assert (vector.size, [*vector.indices], [*vector.values]) == (
        20_002,
        [0, 20_001],
        [-1, 1],
    )


def test_platform_values_are_not_interpreted_as_sql(spark, tmp_path):
    plays = [
        {"obs_id": 1, "platform": "${os} 1.0"},
        {"obs_id": 2, "platform": "${device} 2"},
    ]
    data_dir = awkward_data.write_tables(tmp_path, {"train_plays": plays})
    features_df = features.feature_table(spark, data_dir, str(tmp_path / "out"))
    assert features_df.columns == [
        "obs_id",
        "target",
        "is_test",
        *SCALAR_FEATURES,
        ONE_HOT_FEATURE,
    ]
    assert collect_by_key(features_df, "obs_id", ONE_HOT_FEATURE) == {
        1: [0, 1],
        2: [1, 0],
    }
    written_columns = pq.read_table(tmp_path / "out" / "features").column_names
    assert written_columns == [
        *features_df.columns[:-1],
        "platform_os_${device}",
        "platform_os_${os}",
    ]


def test_holdout_is_last_tenth_of_labeled_ids(spark):
    rows = [
        {"obs_id": n, "reason_end": "" if n % 10 == 0 else None}
        for n in range(10, 256, 5)
    ]
    plays = add_labels(frame(spark, rows))
    assert Holdout.of(plays) == Holdout(240, {"train": 23, "valid": 2, "test": 25})
    with pytest.raises(ValueError, match="at least 10 labeled plays, but there are 9"):
        Holdout.of(plays.filter("obs_id < 100"))


def test_written_table_has_one_column_per_operating_system(
    spark, awkward_dir, tmp_path
):
    features_df = features.feature_table(spark, awkward_dir, str(tmp_path))
    one_hot_by_id = collect_by_key(features_df, "obs_id", ONE_HOT_FEATURE)
    names = (
        features.platform_os_one_hot(spark, awkward_dir).schema[-1].metadata["names"]
    )
    written_table = pq.read_table(tmp_path / "features")
    assert written_table.column_names == [
        "obs_id",
        "target",
        "is_test",
        *SCALAR_FEATURES,
        *names,
    ]
    assert one_hot_by_id == {
        row["obs_id"]: [row[n] for n in names] for row in written_table.to_pylist()
    }


def test_features_have_no_target_leakage(spark, awkward_dir, tmp_path):
    masked_plays = read_all_plays(spark, awkward_dir).withColumn(
        "reason_end", F.lit("x")
    )
    result = build_features(
        masked_plays, *read_stored_catalogs(spark, awkward_dir), tmp_path
    )
    expected = run_sql(awkward_dir, features_sql.FEATURE_TABLE).drop(
        ["target", "is_test"]
    )
    actual_df = result.encoder.systems.to_array(result.rows)
    assert_same_rows(actual_df.select(*expected.column_names), expected)
    assert "Python" not in get_physical_plan(result.rows)


def test_build_features_rejects_missing_column_and_null_id(
    spark, awkward_dir, tmp_path
):
    plays = frame(spark, [{"obs_id": 1}, {"obs_id": None}])
    catalogs = read_stored_catalogs(spark, awkward_dir)
    with pytest.raises(ValueError, match="platform"):
        build_features(plays.drop("platform"), *catalogs, tmp_path)
    with pytest.raises(PySparkException, match="null obs_id"):
        build_features(plays, *catalogs, tmp_path)
