"""Tests that model fits run concurrently only when their training data fits in executor memory."""

import random
from threading import Barrier

import pytest
from pyspark.ml.classification import GBTClassifier

from earshot.features.holdout import Holdout
from earshot.model import experiments
from earshot.model.classifier import Settings
from earshot.model.inputs import Examples, ModelInputs
from earshot.model.memory import FIT_BYTES_SETTING, room_to_fit
from earshot.model.search import SearchSpace, search
from earshot.schemas import ARTIST, TRACK, USER
from earshot.session import create_local_df, run_concurrently
from earshot.storage.progress import Progress
from tests.helpers import at, configured, collect_records

SINGLE_STUMP_SETTINGS = Settings(n_trees=1, max_depth=1)


@pytest.fixture(scope="module")
def examples(spark):
    # These plays are synthetic test data.
    rng = random.Random(4)
    plays = [
        (
            day,
            day % 2,
            False,
            day % 2 + 2 * rng.random(),
            0,
            at(86_400 * day),
            "a",
            "b",
            "c",
        )
        for day in range(200)
    ]
    schema = (
        "obs_id bigint, target int, is_test boolean, ts_diff double, platform_os_index int, "
        f"ts timestamp, {USER} string, {TRACK} string, {ARTIST} string"
    )
    holdout = Holdout(180, {"train": 180, "valid": 20, "test": 0})
    plays_df = holdout.assign(create_local_df(spark, plays, schema))
    return Examples(
        plays_df, holdout, ModelInputs(("ts_diff",), ("platform_os_other",)), None
    )


@pytest.fixture
def fits_at_once(spark, monkeypatch):
    """Limit the memory budget to one fit of `examples` and record the concurrency as each fit starts."""
    active_fits = []
    concurrency_counts = []
    original_fit = GBTClassifier.fit

    def tracked_fit(estimator, df):
        active_fits.append(estimator)
        concurrency_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(GBTClassifier, "fit", tracked_fit)
    with configured(spark, {FIT_BYTES_SETTING: "45000"}):
        yield concurrency_counts


def test_small_fits_run_concurrently(spark):
    barrier = Barrier(3, timeout=60)

    def wait_at_barrier() -> int:
        with room_to_fit(spark, rows=1000, inputs=50):
            return barrier.wait()

    assert sorted(run_concurrently(spark, [wait_at_barrier] * 3)) == [0, 1, 2]


def test_oversized_fit_runs_and_releases_memory_on_failure(spark):
    for _ in range(2):
        with pytest.raises(OSError, match="lost"), room_to_fit(
            spark, rows=10**12, inputs=50
        ):
            raise OSError("lost")


def test_ablation_fits_run_sequentially_and_match_concurrent_results(
    spark, examples, fits_at_once
):
    sequential_results = collect_records(
        experiments.run_ablation(examples, SINGLE_STUMP_SETTINGS)
    )
    assert fits_at_once == [1] * 5
    with configured(spark, {FIT_BYTES_SETTING: str(10**9)}):
        assert (
            collect_records(experiments.run_ablation(examples, SINGLE_STUMP_SETTINGS))
            == sequential_results
        )


def test_search_trials_run_sequentially(spark, examples, fits_at_once, tmp_path):
    space = SearchSpace(trials=3, n_trees=(1, 1), max_depth=(1, 1))
    splits = examples.split("train"), examples.split("valid")
    search(*splits, examples.inputs, Progress(spark, str(tmp_path)), space)
    assert fits_at_once == [1] * 3


def test_monthly_backtest_fits_run_sequentially(examples, fits_at_once):
    experiments.backtest(examples, SINGLE_STUMP_SETTINGS)
    assert fits_at_once == [1] * 3


def test_fits_with_and_without_skip_history_run_sequentially(examples, fits_at_once):
    experiments.evaluate_skip_history_gain(examples, SINGLE_STUMP_SETTINGS)
    assert fits_at_once == [1] * 2
