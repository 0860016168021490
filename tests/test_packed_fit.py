"""Large training sets are fitted on packed rows and must produce the same trees as MLlib."""

import random
from contextlib import contextmanager
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from earshot.features.holdout import Holdout
from earshot.model import experiments, histograms
from earshot.model.boosting import MIN_PACKED_ROWS_SETTING
from earshot.model.classifier import Settings, SkipModel, fit, training_set
from earshot.model.evaluation import overall_auc
from earshot.model.inputs import Examples, ModelInputs
from earshot.model.search import SearchSpace, search
from earshot.schemas import ARTIST, TRACK, USER
from earshot.session import create_local_df
from earshot.storage.progress import Progress
from earshot.storage.workspace import stage
from tests.helpers import at, collect_by_key, configured

TWO_TREE_SETTINGS = Settings(n_trees=2, max_depth=2)


@pytest.fixture(scope="module")
def examples(spark):
    # These plays are synthetic test data.
    rng, plays = random.Random(6), []
    for obs_id in range(14_000):
        ts_diff = rng.expovariate(0.02)
        hour = rng.randrange(24)
        os_index = rng.choice([0, 1, None])
        target = int(
            rng.random()
            < 0.1 + 0.4 * (ts_diff < 30) + hour / 100 + 0.2 * (os_index == 1)
        )
        features = ts_diff if obs_id % 9 else None, hour, 1, os_index
        names = [str(rng.randrange(20)) for _ in range(3)]
        plays.append((obs_id, target, False, *features, at(1000 * obs_id), *names))
    schema = (
        "obs_id bigint, target int, is_test boolean, ts_diff double, hour int, disc_number int, "
        f"platform_os_index int, ts timestamp, {USER} string, {TRACK} string, {ARTIST} string"
    )
    holdout = Holdout(12_600, {"train": 12_600, "valid": 1_400, "test": 0})
    inputs = ModelInputs(
        ("disc_number", "hour", "ts_diff"), ("platform_os_a", "platform_os_b")
    )
    return Examples(
        holdout.assign(stage(create_local_df(spark, plays, schema))),
        holdout,
        inputs,
        None,
    )


@pytest.fixture
def packing(spark, monkeypatch):
    """Return a context manager that forces packed training and disables MLlib's own fit."""

    @contextmanager
    def force_packed_fit():
        with configured(
            spark, {MIN_PACKED_ROWS_SETTING: "0"}
        ), monkeypatch.context() as patch:
            patch.setattr(GBTClassifier, "fit", None)
            patch.setattr("earshot.model.boosting.MAX_COUNTED_ROWS", 1_000)
            patch.setattr("earshot.model.boosting.MIN_TASK_ROWS", 7_000)
            patch.setattr("earshot.model.boosting.TREES_PER_PACKING", 2)
            yield

    return force_packed_fit


def predictions(model: SkipModel, examples: Examples) -> dict[int, float]:
    return collect_by_key(model.score(examples.split("valid")), "obs_id", "pred_proba")


def test_packed_fit_matches_mllib(spark, examples, packing, tmp_path):
    settings = Settings(
        n_trees=4, max_depth=4, subsample=0.6, colsample=0.6, max_bins=16
    )
    mllib_model = fit(examples.split("train"), examples.inputs, settings)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with packing():
        fit(examples.split("train"), examples.inputs, settings).save(
            spark, str(tmp_path)
        )
    packed_model = SkipModel.load(spark, str(tmp_path))
    assert predictions(packed_model, examples) == pytest.approx(
        predictions(mllib_model, examples), abs=1e-12
    )
    assert dict(packed_model.importances()) == pytest.approx(
        dict(mllib_model.importances()), abs=1e-12
    )
    assert packed_model.classifier.totalNumNodes == mllib_model.classifier.totalNumNodes
    assert packed_model.settings == mllib_model.settings
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(
    ("kept", "changes"),
    [
        ("obs_id < 3", {"partitions": 7}),
        ("obs_id = 0", {"subsample": 1.0}),
        ("true", {"max_bins": 300}),
        ("true", {"max_depth": 0}),
        ("target = 1", {"n_trees": 1}),
    ],
)
def test_packed_fit_matches_mllib_on_edge_cases(examples, packing, kept, changes):
    train_df = examples.split("train").filter(kept)
    settings = replace(TWO_TREE_SETTINGS, **changes)
    expected = predictions(fit(train_df, examples.inputs, settings), examples)
    with packing():
        packed_model = fit(train_df, examples.inputs, settings)
    assert predictions(packed_model, examples) == pytest.approx(expected, abs=1e-12)


def test_packed_backtest_shuffles_only_ids_and_bins(examples, packing, monkeypatch):
    df_cls = type(examples.rows)
    shuffled_columns = set()
    original_repartition = df_cls.repartition

    def repartition_spy(df, *args):
        shuffled_columns.update(df.columns)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_cls, "repartition", repartition_spy)
    with packing():
        experiments.backtest(examples, TWO_TREE_SETTINGS, months=1)
    assert shuffled_columns == {"obs_id", "target", "system", "bins"}


@pytest.mark.parametrize("changes", [{}, {"seed": 7}, {"max_bins": 8}])
def test_binned_training_set_supports_feature_subset_and_different_settings(
    examples, packing, changes
):
    train_df = examples.split("train")
    settings = replace(TWO_TREE_SETTINGS, **changes)
    inputs = examples.inputs.without(["hour"])
    expected = predictions(fit(train_df, inputs, settings), examples)
    with packing(), training_set(
        train_df, examples.inputs, TWO_TREE_SETTINGS
    ) as train_set:
        packed_model = replace(train_set, inputs=inputs).fit(settings)
    assert predictions(packed_model, examples) == pytest.approx(expected, abs=1e-12)


def test_binning_matches_mllib_with_duplicate_rows_and_null_ids(examples, packing):
    base_df = examples.split("train").withColumn("obs_id", F.nullifzero("obs_id"))
    train_df = base_df.union(base_df.filter("obs_id IS NULL OR ts_diff > 40"))
    expected = predictions(fit(train_df, examples.inputs, TWO_TREE_SETTINGS), examples)
    with packing():
        packed_model = fit(train_df, examples.inputs, TWO_TREE_SETTINGS)
    assert predictions(packed_model, examples) == pytest.approx(expected, abs=1e-12)


def test_overall_auc_scores_each_play_once(spark, examples):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda target: call_count.add(1) or float(target), "double")
    model = SimpleNamespace(
        score=lambda df: df.withColumn("pred_proba", counting_udf("target"))
    )
    assert (overall_auc(model, examples.split("valid")), call_count.value) == (1, 1_400)


def test_histograms_aggregate_multiple_features_per_pass(monkeypatch):
    rng = np.random.default_rng(2)
    num_rows = 5_000
    bins_per_feature = {0: 64, 1: 64, 2: 3, 3: 2}
    bins = np.array(
        [rng.integers(0, bins_per_feature[index], num_rows) for index in range(3)],
        np.uint8,
    )
    sign = rng.choice([-1, 1], num_rows)
    os_index = rng.integers(-1, 2, num_rows)
    block = {
        "sign": sign,
        "draws": np.ones(num_rows, int),
        "system": os_index,
        "bins": bins,
    }
    bincount_calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: bincount_calls.append(1) or original_bincount(*args),
    )
    ((_, totals),) = histograms.compute_node_histograms(
        block, 0, True, {}, {0}, bins_per_feature
    )
    columns = zip([*bins, os_index == 0], bins_per_feature.values())
    signs_by_bin = [
        sign[column == bin_index]
        for column, num_bins in columns
        for bin_index in range(num_bins)
    ]
    assert totals.T.tolist() == [
        [len(signs), signs.sum(), len(signs)] for signs in signs_by_bin
    ]
    assert len(bincount_calls) == 2 * 3


def test_packed_search_selects_same_best_trial_as_mllib(
    spark, examples, packing, tmp_path
):
    space = SearchSpace(trials=2, n_trees=(2, 2), max_depth=(2, 3))
    search_args = examples.split("train"), examples.split("valid"), examples.inputs
    mllib_result = search(*search_args, Progress(spark, str(tmp_path / "plain")), space)
    with packing():
        packed_result = search(
            *search_args, Progress(spark, str(tmp_path / "packed")), space
        )
    aucs = [
        [trial.valid_auc for trial in result.trials]
        for result in (packed_result, mllib_result)
    ]
    assert (
        aucs[0] == pytest.approx(aucs[1])
        and packed_result.best.number == mllib_result.best.number
    )


def test_packed_backtest_aucs_match_mllib(examples, packing):
    expected = collect_by_key(
        experiments.backtest(examples, TWO_TREE_SETTINGS), "month", "auc"
    )
    with packing():
        actual = collect_by_key(
            experiments.backtest(examples, TWO_TREE_SETTINGS), "month", "auc"
        )
    assert (
        actual == pytest.approx(expected)
        and len(actual) == 3
        and min(actual.values()) > 0.6
    )


def test_packed_skip_history_gain_matches_mllib(examples, packing):
    mllib_df = experiments.evaluate_skip_history_gain(examples, TWO_TREE_SETTINGS)
    with packing():
        packed_df = experiments.evaluate_skip_history_gain(examples, TWO_TREE_SETTINGS)
    actual, expected = (
        collect_by_key(df, "added_group", "valid_auc") for df in (packed_df, mllib_df)
    )
    assert actual == pytest.approx(expected) and min(actual.values()) > 0.6
