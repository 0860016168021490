"""End-to-end tests for the jobs and CLI commands."""

import json
import statistics
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from earshot import cli
from earshot.model.classifier import TrainingSet
from earshot.model.store import ModelStore
from earshot.plans import (
    features_sql,
    loading_sql,
    models,
    skips_sql,
    streams,
    streams_sql,
)
from earshot.plans.registry import get_named_queries
from earshot.schemas import PLAY_COLUMNS
from earshot.streaming.landing import open_log_tables
from tests import awkward_data
from tests.helpers import (
    FAST_FIT_SETTINGS,
    FAST_SEARCH_SPACE,
    assert_same_rows,
    collect_by_key,
    read_prediction_rows,
    pairwise_auc,
    collect_records,
    run_sql,
)

NEW_PLAYS_SQL = f"""
    SELECT obs_id, CASE WHEN reason_end IS NOT NULL THEN {loading_sql.TARGET} END AS target
    FROM ({loading_sql.FEED_PLAYS}) ANTI JOIN ({loading_sql.ALL_PLAYS}) USING (obs_id)"""


def load_new_targets(data_dir: str) -> dict[int, int | None]:
    return {
        row["obs_id"]: row["target"]
        for row in run_sql(data_dir, NEW_PLAYS_SQL).to_pylist()
    }


def compute_auc(targets: dict, predictions: dict) -> float:
    assert predictions.keys() == targets.keys() and all(
        0 <= p <= 1 for p in predictions.values()
    )
    return pairwise_auc(
        (predictions[obs_id], target)
        for obs_id, target in targets.items()
        if target is not None
    )


def test_failed_prediction_run_resumes_without_repeating_completed_work(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_fit, fit_calls = TrainingSet.fit, []
    failing_settings = FAST_SEARCH_SPACE.draw()[1]

    def fit_but_fail_once(self, settings):
        fit_calls.append(settings)
        if settings == failing_settings and fit_calls.count(failing_settings) == 1:
            raise OSError("the power went off")
        return original_fit(self, settings)

    monkeypatch.setattr(TrainingSet, "fit", fit_but_fail_once)
    with pytest.raises(OSError, match="power"):
        models.train_and_predict(spark, sample_dir, str(tmp_path), FAST_SEARCH_SPACE)
    with pytest.raises(ValueError, match="has not finished"):
        ModelStore(spark, str(tmp_path / "model")).load()
    feature_files = set((tmp_path / "features").iterdir())
    result_df = models.train_and_predict(
        spark, sample_dir, str(tmp_path), FAST_SEARCH_SPACE
    )
    assert (
        fit_calls[3:] == [failing_settings]
        and set((tmp_path / "features").iterdir()) == feature_files
    )

    predictions = collect_by_key(result_df, "obs_id", "pred_proba")
    unlabeled = run_sql(
        sample_dir, f"{features_sql.FEATURE_TABLE} WHERE is_test"
    ).to_pylist()
    short_gap_ids = {play["obs_id"] for play in unlabeled if 1 <= play["ts_diff"] <= 30}
    assert read_prediction_rows(tmp_path / "predictions") == sorted(predictions.items())
    assert predictions.keys() == {play["obs_id"] for play in unlabeled}
    assert statistics.mean(
        predictions[obs_id] for obs_id in short_gap_ids
    ) > statistics.mean(predictions.values())

    report = json.loads((tmp_path / "report.json").read_text())
    assert min(report["train_auc"], report["valid_auc"]) > 0.65
    assert len(report["feature_importances"]) == 20
    assert report["split_sizes"]["test"] == len(predictions)
    saved_model, _ = ModelStore(spark, str(tmp_path / "model")).load()
    assert saved_model.settings == replace(
        FAST_SEARCH_SPACE.draw()[report["best_trial"] - 1], partitions=2
    )


def test_prediction_job_meets_auc_threshold_and_scores_short_gaps_higher(
    spark, data_root, tmp_path
):
    result_df = models.skip_prediction_job(
        spark, f"{data_root}/sf0.1", str(tmp_path), FAST_SEARCH_SPACE
    )
    predictions = collect_by_key(result_df, "obs_id", "pred_proba")
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["split_sizes"]["train"] > 5000 and report["valid_auc"] > 0.65
    features = pq.read_table(
        tmp_path / "features", filters=[("is_test", "=", True)]
    ).to_pylist()
    short_gap_ids = {play["obs_id"] for play in features if 1 <= play["ts_diff"] <= 30}
    assert predictions.keys() == {play["obs_id"] for play in features}
    other_ids = predictions.keys() - short_gap_ids
    means = [
        statistics.mean(map(predictions.get, ids)) for ids in (short_gap_ids, other_ids)
    ]
    assert means[0] > means[1]


def test_search_selects_highest_auc_and_reuses_completed_trials(
    spark, awkward_dir, tmp_path, monkeypatch
):
    trials = collect_records(
        models.tune_skip_model(spark, awkward_dir, str(tmp_path), FAST_SEARCH_SPACE)
    )
    monkeypatch.delattr("earshot.jobs.prediction.build_features")
    monkeypatch.delattr("earshot.model.search.training_set")
    rerun_df = models.tune_skip_model(
        spark, awkward_dir, str(tmp_path), FAST_SEARCH_SPACE
    )
    assert collect_records(rerun_df) == trials
    best = max(sorted(trials, key=lambda t: t["trial"]), key=lambda t: t["valid_auc"])
    assert len(trials) == 3 and [trial for trial in trials if trial["is_best"]] == [
        best
    ]


def test_search_selects_first_trial_with_single_class_and_null_features(
    spark, tmp_path
):
    plays = [{"obs_id": obs_id, "reason_end": "trackdone"} for obs_id in range(10)]
    data_dir = awkward_data.write_tables(tmp_path, {"train_plays": plays})
    trials_df = models.tune_skip_model(
        spark, data_dir, space=replace(FAST_SEARCH_SPACE, trials=2)
    )
    assert collect_by_key(trials_df, "trial", "valid_auc", "is_best") == {
        1: (None, True),
        2: (None, False),
    }


def test_saved_model_scores_new_export(spark, sample_dir, tmp_path):
    scored_df = models.score_new_plays(
        spark, sample_dir, str(tmp_path), FAST_FIT_SETTINGS
    )
    predictions = collect_by_key(scored_df, "obs_id", "pred_proba")
    assert collect_by_key(scored_df, "obs_id", "target") == load_new_targets(sample_dir)
    assert compute_auc(load_new_targets(sample_dir), predictions) > 0.65
    assert read_prediction_rows(tmp_path / "predictions") == sorted(predictions.items())


def test_saved_model_scores_streamed_plays_exactly_once(spark, sample_dir, tmp_path):
    runs = (
        streams.stream_score_plays(spark, sample_dir, str(tmp_path), FAST_FIT_SETTINGS)
        for _ in "12"
    )
    first_run, second_run = (
        collect_by_key(scored_df, "obs_id", "pred_proba") for scored_df in runs
    )
    assert (
        compute_auc(load_new_targets(sample_dir), first_run) > 0.6
        and second_run == first_run
    )


def test_predict_and_score_commands_on_raw_files(spark, awkward_dir, tmp_path):
    raw_dir = awkward_data.write_raw_files(tmp_path, awkward_data.make_tables())
    output_dir = tmp_path / "output"
    path_args = [
        f"--logs={raw_dir / 'logs'}",
        f"--catalog={raw_dir / 'catalog'}",
        f"--output={output_dir}",
    ]
    cli.main(
        [
            "predict",
            *path_args,
            "--trials=2",
            "--trees",
            "2",
            "3",
            "--max-catalog-files=40",
        ]
    )

    plays = run_sql(awkward_dir, loading_sql.LOAD_PLAY_LOGS).to_pylist()
    unlabeled_ids = sorted(
        play["obs_id"] for play in plays if play["reason_end"] is None
    )
    ids, probabilities = zip(*read_prediction_rows(output_dir / "predictions"))
    assert list(ids) == unlabeled_ids and all(0 <= p <= 1 for p in probabilities)
    report = json.loads((output_dir / "report.json").read_text())
    assert (
        report["row_counts"]["plays"]
        == len(plays)
        == sum(report["split_sizes"].values())
    )
    assert report["row_counts"]["rejected_lines"] > 0
    assert report["null_counts"]["reason_end"] == len(unlabeled_ids)

    def make_log_line(play_id: int, username: str) -> str:
        values = {
            "obs_id": str(play_id),
            "username": username,
            "ts": "2030-01-01 00:00:00",
        }
        return "\t".join(values.get(column, "") for column in PLAY_COLUMNS)

    new_lines = [
        make_log_line(-5001, "shared"),
        make_log_line(-5002, "newcomer"),
        make_log_line(unlabeled_ids[0], "ana"),
        "cut off",
    ]
    (tmp_path / "later.txt").write_text(
        "\n".join(["\t".join(PLAY_COLUMNS), *new_lines])
    )
    score_args = [f"--logs={tmp_path / 'later.txt'}", f"--output={tmp_path / 'scores'}"]
    cli.main(["score", f"--trained={output_dir}", *score_args])
    ids, probabilities = zip(*read_prediction_rows(tmp_path / "scores" / "predictions"))
    assert ids == (-5002, -5001) and all(0 <= p <= 1 for p in probabilities)


def test_report_command_writes_every_section(spark, awkward_dir, tmp_path):
    raw_dir = awkward_data.write_raw_files(tmp_path, awkward_data.make_tables())
    cli.main(
        ["report", f"--logs={raw_dir / 'logs'}", f"--output={tmp_path / 'report'}"]
    )
    sections = run_sql(awkward_dir, skips_sql.SKIP_REPORT_JOB)["section"].to_pylist()
    row_counts = {
        path.name: pq.read_table(path).num_rows
        for path in (tmp_path / "report").iterdir()
    }
    assert row_counts == {name: sections.count(name) for name in sections}


def test_watch_command_loads_each_file_once(spark, awkward_dir, tmp_path):
    raw_dir = awkward_data.write_raw_files(tmp_path, awkward_data.make_tables())
    for _ in range(2):
        cli.main(
            ["watch", f"--logs={raw_dir / 'logs'}", f"--output={tmp_path / 'landed'}"]
        )
    loaded_files_df = open_log_tables(spark, str(tmp_path / "landed")).files.read()
    assert_same_rows(
        loaded_files_df, run_sql(awkward_dir, streams_sql.STREAM_LOG_FILES)
    )


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "skip_rate_by_hour", f"--data={awkward_dir}", f"--output={tmp_path}"]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, run_sql(awkward_dir, skips_sql.SKIP_RATE_BY_HOUR))


def test_query_command_forwards_training_options(spark, awkward_dir, tmp_path):
    options = [
        f"--data={awkward_dir}",
        f"--output={tmp_path}",
        "--max-training-rows=100",
    ]
    cli.main(["query", "tune_skip_model", *options, "--trials=1", "--trees=2"])
    settings = ModelStore(spark, str(tmp_path / "model")).load()[0].settings
    assert pq.read_table(tmp_path / "result").num_rows == 1
    assert (settings.n_trees, settings.max_rows) == (2, 100)


def test_list_command_describes_every_query(capsys):
    cli.main(["list"])
    listed_names = [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_names == list(get_named_queries())
