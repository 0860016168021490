"""Tests that the live model is only replaced once a new version is fully saved."""

import json
from functools import partial

import pytest

from earshot.model.classifier import Settings, SkipModel
from earshot.model.search import SearchSpace
from earshot.model.store import ModelStore, ModelVersion
from earshot.plans import features_sql, models, updates_sql
from tests import awkward_data
from tests.helpers import fail_after, collect_records, run_sql

TINY_FIT_SETTINGS = Settings(n_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def one_class_dir(tmp_path_factory) -> str:
    plays = [
        {"obs_id": n, "reason_end": "trackdone", "platform": "other"} for n in range(10)
    ]
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("one_class"), {"train_plays": plays}
    )


def test_failed_retraining_preserves_live_model_and_encoder(
    spark, awkward_dir, one_class_dir, tmp_path, monkeypatch
):
    def load_live_state() -> tuple:
        model, encoder = ModelStore(spark, str(tmp_path / "model")).load()
        return (
            model.classifier.toDebugString,
            encoder.systems,
            set(encoder.codes.entries.collect()),
        )

    models.train_skip_model(spark, awkward_dir, str(tmp_path), TINY_FIT_SETTINGS)
    initial_state = load_live_state()
    fail_after(monkeypatch, SkipModel, "save")
    for retrain in (
        partial(models.train_skip_model, settings=TINY_FIT_SETTINGS),
        partial(models.tune_skip_model, space=SearchSpace(trials=1, n_trees=(2, 2))),
        partial(models.score_new_plays, settings=TINY_FIT_SETTINGS),
        partial(models.retrain_and_promote_job, settings=TINY_FIT_SETTINGS),
    ):
        with pytest.raises(OSError, match="power"):
            retrain(spark, one_class_dir, str(tmp_path))
        assert load_live_state() == initial_state


def test_truncated_version_pointer_is_ignored(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.publish(ModelVersion("old trees", "old codes"))
    (tmp_path / "live" / "2.json").write_text('{"trees": "ne')
    assert store.live() == ModelVersion("old trees", "old codes")
    store.publish(ModelVersion("new trees", "new codes"))
    assert store.live() == ModelVersion("new trees", "new codes")


def test_model_with_higher_auc_is_promoted(spark, sample_dir, tmp_path):
    settings = Settings(n_trees=8, max_depth=3)
    rows = collect_records(
        models.retrain_and_promote_job(spark, sample_dir, str(tmp_path), settings)
    )
    before = run_sql(sample_dir, features_sql.ORDERED_HOLDOUT).to_pylist()
    upserted_splits_sql = (
        f"WITH plays AS ({updates_sql.UPSERT_PLAY_LOG}) {features_sql.SPLITS}"
    )
    after = run_sql(sample_dir, upserted_splits_sql).to_pylist()
    train_ids = [
        {p["obs_id"] for p in plays if p["split"] == "train"}
        for plays in (before, after)
    ]
    eval_labels = [
        p["target"]
        for p in after
        if p["split"] == "valid" and p["obs_id"] not in train_ids[0]
    ]
    for row, name, ids in zip(rows, ["current", "candidate"], train_ids, strict=True):
        assert list(row.values())[:5] == [
            name,
            8,
            len(ids),
            len(eval_labels),
            sum(eval_labels),
        ]
        assert row["auc"] > 0.65

    candidate_is_better = rows[1]["auc"] > rows[0]["auc"]
    assert [row["is_live"] for row in rows] == [
        not candidate_is_better,
        candidate_is_better,
    ]
    (decision_path,) = tmp_path.glob("model/decisions/*.json")
    assert json.loads(decision_path.read_text()) == rows
    assert (
        ModelStore(spark, str(tmp_path / "model")).live().trees == decision_path.stem
    ) == candidate_is_better


def test_current_model_stays_live_when_auc_is_undefined(spark, one_class_dir):
    rows = collect_records(
        models.retrain_and_promote_job(spark, one_class_dir, settings=TINY_FIT_SETTINGS)
    )
    assert [(row["auc"], row["is_live"]) for row in rows] == [
        (None, True),
        (None, False),
    ]
