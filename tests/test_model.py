"""Test the classifier's holdout accuracy and check its metrics against brute-force calculations."""

import math
import random
import statistics
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from earshot.model import evaluation, experiments, segments
from earshot.model.classifier import Settings, SkipModel, fit, training_set
from earshot.model.inputs import Examples
from earshot.model.search import FULL_SEARCH
from earshot.plans import models
from earshot.schemas import ARTIST, TRACK, USER
from earshot.session import create_local_df
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.stored import read_all_plays
from tests.helpers import (
    FAST_FIT_SETTINGS,
    at,
    collect_by_key,
    configured,
    frame,
    pairwise_auc,
    collect_records,
)

MIN_EXPECTED_AUC = 0.65


@pytest.fixture(scope="module")
def examples(spark, sample_dir, tmp_path_factory):
    plays_df = read_all_plays(spark, sample_dir)
    catalogs = read_stored_catalogs(spark, sample_dir)
    dataset = Examples.build(plays_df, *catalogs, tmp_path_factory.mktemp("encoder"))
    return dataset.staged(USER, "ts", TRACK, ARTIST)


@pytest.fixture(scope="module")
def model(examples):
    return fit(examples.split("train"), examples.inputs, FAST_FIT_SETTINGS)


@pytest.fixture(scope="module")
def scored(examples, model) -> dict[str, list[dict]]:
    return {
        split: collect_records(model.score(examples.split(split)))
        for split in ("train", "valid")
    }


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    """Return a query runner that uses the `model` fixture's settings, so queries refit the same model."""
    return lambda query: query(spark, sample_dir, settings=FAST_FIT_SETTINGS)


def compute_auc(plays: list[dict]) -> float | None:
    return pairwise_auc((play["pred_proba"], play["target"]) for play in plays)


def test_training_scores_every_labeled_play(run, scored):
    actual = collect_by_key(
        run(models.train_skip_model), "obs_id", "split", "target", "pred_proba"
    )
    plays = scored["train"] + scored["valid"]
    assert actual == {
        p["obs_id"]: (p["split"], p["target"], pytest.approx(p["pred_proba"]))
        for p in plays
    }


def test_metrics_by_split(run, scored):
    metrics_df = run(models.evaluate_skip_model)
    actual = collect_by_key(
        metrics_df, "split", "plays", "positives", "auc", "log_loss"
    )
    for split, plays in scored.items():
        log_loss = statistics.mean(
            -math.log(abs(1 - p["target"] - p["pred_proba"])) for p in plays
        )
        positives = sum(play["target"] for play in plays)
        assert actual[split] == pytest.approx(
            (len(plays), positives, compute_auc(plays), log_loss)
        )
        assert compute_auc(plays) > MIN_EXPECTED_AUC and log_loss < math.log(2)


def test_calibration(run, scored):
    bins = defaultdict(list)
    for play in scored["valid"]:
        bins[min(int(play["pred_proba"] * 10), 9)].append(
            (play["pred_proba"], play["target"])
        )
    calibration_df = run(models.model_calibration).filter("split = 'valid'")
    actual = collect_by_key(calibration_df, "bin", "plays", "mean_proba", "target_rate")
    assert actual.keys() == bins.keys() and len(bins) > 3
    for bin_index, plays in bins.items():
        assert actual[bin_index] == pytest.approx((len(plays), *np.mean(plays, axis=0)))


def test_metrics_by_user(run, scored):
    plays_by_user = defaultdict(list)
    for play in scored["valid"]:
        plays_by_user[play[USER]].append(play)
    plays_by_user.pop(None, None)
    train_users = {play[USER] for play in scored["train"]}
    metrics_df = run(models.model_quality_by_user)
    actual = collect_by_key(
        metrics_df, USER, "plays", "seen_in_train", "mean_proba", "auc"
    )
    assert actual.keys() == plays_by_user.keys()
    for user, plays in plays_by_user.items():
        mean_proba = statistics.mean(play["pred_proba"] for play in plays)
        assert actual[user] == pytest.approx(
            (len(plays), user in train_users, mean_proba, compute_auc(plays))
        )


def test_boosting_curve_matches_model_with_fewer_trees(run, examples, model, scored):
    curve_df = evaluation.compute_boosting_curve(
        model, examples.split("train", "valid"), trees_per_pass=4
    )
    actual = collect_by_key(curve_df, "round", "train_auc", "valid_auc")
    five_tree_model = fit(
        examples.split("train"), examples.inputs, replace(FAST_FIT_SETTINGS, n_trees=5)
    )
    assert sorted(actual) == list(range(1, FAST_FIT_SETTINGS.n_trees + 1))
    assert actual[5][1] == pytest.approx(
        evaluation.overall_auc(five_tree_model, examples.split("valid"))
    )
    assert actual[10] == pytest.approx(
        (compute_auc(scored["train"]), compute_auc(scored["valid"]))
    )
    assert actual[10][0] > actual[1][0]
    single_pass_aucs = collect_by_key(run(models.boosting_curve), "round", "valid_auc")
    assert single_pass_aucs == pytest.approx(
        {round_num: aucs[1] for round_num, aucs in actual.items()}
    )


def test_importances_are_normalized_over_model_inputs_and_rank_ts_diff_highly(
    run, model
):
    features_by_rank = collect_by_key(
        run(models.feature_importances), "rank", "feature"
    )
    assert features_by_rank == {
        rank: name for rank, (name, _) in enumerate(model.importances(), start=1)
    }
    names, importances = zip(*model.importances(top=1000))
    assert sorted(names) == sorted(set(model.inputs.names))
    assert not {"obs_id", "target", "is_test"} & set(names)
    assert "ts_diff" in names[:5] and len(model.importances()) == 20
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_predictions_are_unchanged_after_reload_or_refit_on_repartitioned_rows(
    spark, examples, model, scored, tmp_path
):
    model.save(spark, str(tmp_path))
    loaded_model = SkipModel.load(spark, str(tmp_path))
    refitted_model = fit(
        examples.split("train").repartition(5), examples.inputs, FAST_FIT_SETTINGS
    )
    expected = {play["obs_id"]: play["pred_proba"] for play in scored["valid"]}
    assert (loaded_model.inputs, loaded_model.settings) == (
        model.inputs,
        model.settings,
    )
    for other_model in (loaded_model, refitted_model):
        assert (
            collect_by_key(
                other_model.score(examples.split("valid")), "obs_id", "pred_proba"
            )
            == expected
        )


def test_fit_with_many_trees_is_independent_of_cluster_size(
    spark, examples, monkeypatch
):
    monkeypatch.setattr("earshot.model.classifier.SINGLE_PARTITION_ROWS", 400)
    results = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with configured(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            model = fit(
                examples.split("train"),
                examples.inputs,
                Settings(n_trees=30, max_depth=3),
            )
        assert (model.settings.partitions, model.classifier.getNumTrees) == (5, 30)
        results.append(
            collect_by_key(model.score(examples.split("valid")), "obs_id", "pred_proba")
        )
    assert results[0] == pytest.approx(results[1], abs=1e-9)


def test_sparse_vectors_produce_same_predictions(examples, scored, monkeypatch):
    monkeypatch.setattr("earshot.model.inputs.FEW_VALUES", 0)
    sparse_model = fit(examples.split("train"), examples.inputs, FAST_FIT_SETTINGS)
    actual = collect_by_key(
        sparse_model.score(examples.split("valid")), "obs_id", "pred_proba"
    )
    assert actual == pytest.approx(
        {play["obs_id"]: play["pred_proba"] for play in scored["valid"]}
    )


def test_training_set_is_limited_to_exactly_max_rows(examples):
    with training_set(
        examples.split("train"), examples.inputs, Settings(max_rows=123)
    ) as train_set:
        assert train_set.rows.count() == 123


def test_contributions_sum_to_log_odds(run, examples, model):
    explanations_df = run(models.explain_predictions)
    names = explanations_df.schema["contributions"].metadata["names"]
    plays = collect_records(explanations_df)
    ts_diffs = collect_by_key(examples.split("test"), "obs_id", "ts_diff")
    contributions = np.array([play["contributions"] for play in plays])
    (base_value,) = {play["base"] for play in plays}
    assert tuple(names) == model.inputs.names and len(plays) == len(ts_diffs)
    probabilities = 1 / (1 + np.exp(-base_value - contributions.sum(axis=1)))
    assert probabilities == pytest.approx(
        [play["pred_proba"] for play in plays], abs=1e-9
    )
    top_indices = abs(contributions).argmax(axis=1)
    assert [play["top_feature"] for play in plays] == [
        names[index] for index in top_indices
    ]
    assert not contributions[
        :, model.classifier.featureImportances.toArray() == 0
    ].any()

    ts_diff_index = names.index("ts_diff")
    assert ts_diff_index in abs(contributions).mean(axis=0).argsort()[-5:]
    assert (
        contributions[
            [1 <= ts_diffs[play["obs_id"]] <= 30 for play in plays], ts_diff_index
        ].mean()
        > 0
    )


def test_ablation_ranks_session_features_highest(run, scored):
    ablation_df = run(models.feature_group_ablation)
    expected_drop_counts = {
        "none": 0,
        "session": 3,
        "repetition": 2,
        "profile": 4,
        "catalog": 13,
    }
    aucs, auc_losses = (
        collect_by_key(ablation_df, "dropped_group", column)
        for column in ("valid_auc", "auc_loss")
    )
    assert (
        collect_by_key(ablation_df, "dropped_group", "n_dropped")
        == expected_drop_counts
    )
    assert aucs["none"] == pytest.approx(compute_auc(scored["valid"]))
    assert max(auc_losses, key=auc_losses.get) == "session" and auc_losses["none"] == 0


def test_skip_history_gain_is_relative_to_baseline_model(run, scored):
    gain_df = run(models.skip_history_gain)
    actual = collect_by_key(gain_df, "added_group", "valid_auc", "auc_gain")
    baseline_auc, (extended_auc, gain) = (
        compute_auc(scored["valid"]),
        actual["skip_history"],
    )
    assert actual["none"] == pytest.approx((baseline_auc, 0))
    assert (
        extended_auc > MIN_EXPECTED_AUC
        and gain != 0
        and gain == pytest.approx(extended_auc - baseline_auc)
    )


def test_backtest_trains_only_on_earlier_months(run, examples, scored):
    months = [
        p["ts"].date().replace(day=1)
        for plays in scored.values()
        for p in plays
        if p["ts"]
    ]
    backtest_df = run(models.rolling_backtest)
    assert collect_by_key(backtest_df, "month", "train_plays", "eval_plays") == {
        month: (sum(other < month for other in months), months.count(month))
        for month in sorted(set(months))[-3:]
    }
    aucs = collect_by_key(backtest_df, "month", "auc")
    assert statistics.mean(aucs.values()) > MIN_EXPECTED_AUC

    last_month = max(months)
    flipped_target = F.expr(
        f"IF(ts >= TIMESTAMP '{last_month} 00:00:00Z', 1 - target, target)"
    )
    flipped_examples = replace(
        examples, rows=examples.rows.withColumn("target", flipped_target)
    )
    assert experiments.backtest(
        flipped_examples, FAST_FIT_SETTINGS, months=1
    ).first().auc == pytest.approx(1 - aucs[last_month])


def test_backtest_auc_is_null_for_month_without_training_data(examples):
    single_month_examples = replace(
        examples, rows=examples.rows.withColumn("ts", F.lit(at(0)))
    )
    (row,) = experiments.backtest(single_month_examples, FAST_FIT_SETTINGS).collect()
    assert (row.train_plays, row.auc) == (0, None)


def test_full_search_samples_distinct_reproducible_settings_within_bounds():
    candidates = FULL_SEARCH.draw()
    assert (
        len(set(candidates)) == 30
        and candidates[:3] == replace(FULL_SEARCH, trials=3).draw()
    )
    for name in ("n_trees", "max_depth", "learning_rate", "subsample", "colsample"):
        low, high = getattr(FULL_SEARCH, name)
        assert all(low <= getattr(settings, name) <= high for settings in candidates)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_listeners_are_assigned_to_nearest_centroid(spark, request, tables):
    listeners = collect_records(
        models.listener_segments(spark, request.getfixturevalue(tables))
    )
    points = np.array(
        [[row[column] for column in segments.SHARE_COLUMNS] for row in listeners]
    )
    labels = np.array([row["segment"] for row in listeners])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert set(labels) == {0, 1, 2, 3} and points.sum(axis=1) == pytest.approx(1)
    assert [row["distance"] for row in listeners] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()


def test_fewer_distinct_listeners_than_segments(spark):
    hour_by_user = {"a": 7, "b": 8, "c": 13, None: 16}
    plays_df = frame(
        spark,
        [{USER: user, "ts": at(3600 * hour)} for user, hour in hour_by_user.items()],
    )
    actual = collect_by_key(
        segments.segment_listeners(plays_df), USER, "segment", "distance"
    )
    assert actual == {"a": (1, 0), "b": (1, 0), "c": (0, 0)}
    assert segments.segment_listeners(plays_df.limit(0)).isEmpty()


def test_empty_cluster_is_reseeded_with_farthest_point(spark):
    rng = random.Random(8)
    rows = [[rng.random() for _ in segments.SHARE_COLUMNS] for _ in range(20)]
    points_df = create_local_df(
        spark, rows, ", ".join(f"{column} double" for column in segments.SHARE_COLUMNS)
    )
    centroids = segments._reseed_empty_clusters(points_df, [(0.5,) * 4, (9.0,) * 4], 4)
    labels = np.linalg.norm(
        np.array(rows)[:, None] - np.array(centroids), axis=2
    ).argmin(axis=1)
    assert set(labels) == {0, 1, 2, 3}
