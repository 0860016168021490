"""Queries that train, evaluate and apply the skip classifier.

These queries default to a 100-tree model and the full hyperparameter search, which takes hours.
For a quick run, pass smaller `settings` or a smaller `space`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.features.holdout import TEST, TRAIN, VALID
from earshot.incremental import merges
from earshot.jobs import prediction
from earshot.jobs.retraining import Contender, promote_best_model
from earshot.model import evaluation, experiments, scoring
from earshot.model.classifier import Settings, SkipModel, fit
from earshot.model.explanation import explain
from earshot.model.inputs import Examples
from earshot.model.search import FULL_SEARCH, SearchSpace
from earshot.model.segments import segment_listeners
from earshot.model.store import ModelStore
from earshot.schemas import PLAY_ID, USER
from earshot.session import create_local_df, run_concurrently
from earshot.sources.catalogs import read_stored_catalogs
from earshot.sources.sinks import write_predictions
from earshot.sources.stored import read_all_plays, read_feed, read_table, table_path
from earshot.storage.progress import Progress, compute_input_signature
from earshot.storage.workspace import new_staging_path, stage

_STORED_INPUTS = ("train_plays", "test_plays", "track_docs", "episode_docs")
_RAW_INPUTS = ("log_lines", "catalog_files")


def skip_prediction_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: SearchSpace = FULL_SEARCH,
) -> DataFrame:
    """Run the main job: read raw logs and catalog files and write skip probabilities to CSV."""
    log_lines, catalog_files = (
        read_table(spark, data_dir, name) for name in _RAW_INPUTS
    )
    output_dir = output_dir or new_staging_path(spark, "prediction")
    signature = _get_input_signature(spark, data_dir, _RAW_INPUTS)
    return prediction.predict_from_files(
        spark, log_lines, catalog_files, output_dir, space, signature=signature
    )


def train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: SearchSpace = FULL_SEARCH,
) -> DataFrame:
    """Train on the stored logs and catalogs and write skip probabilities to CSV (resumable)."""
    return prediction.train_and_predict(
        *_read_inputs(spark, data_dir),
        output_dir or new_staging_path(spark, "prediction"),
        space,
        _get_input_signature(spark, data_dir, _STORED_INPUTS),
    )


def baseline_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write baseline predictions from each listener's skip rate, as a benchmark for models."""
    baseline = scoring.predict_listener_baseline(read_all_plays(spark, data_dir))
    return write_predictions(
        baseline, f"{output_dir or new_staging_path(spark, 'baseline')}/predictions"
    )


def train_skip_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit the classifier on the train split, save it, and score every labeled play."""
    examples, model = _fit_model(
        spark, data_dir, settings, _create_model_store(spark, output_dir)
    )
    scored = model.score(examples.split(TRAIN, VALID))
    return scored.select(PLAY_ID, "split", "target", "pred_proba")


def tune_skip_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    space: SearchSpace = FULL_SEARCH,
) -> DataFrame:
    """Tune hyperparameters on validation AUC, publish the best model and return all trials."""
    output_dir = output_dir or new_staging_path(spark, "search")
    signature = _get_input_signature(spark, data_dir, _STORED_INPUTS)
    progress = Progress(spark, f"{output_dir}/progress", signature)
    run = prediction.TrainingRun(*_read_inputs(spark, data_dir), output_dir, progress)
    search_result = run.search(space)
    run.publish(search_result.model)
    return search_result.as_table(spark)


def evaluate_skip_model(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the classifier's AUC and log loss on the train and validation splits."""
    examples, model = _fit_model(spark, data_dir, settings)
    return evaluation.evaluate_by_split(model, examples.split(TRAIN, VALID))


def model_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Check calibration by comparing predicted probabilities with observed skip rates."""
    examples, model = _fit_model(spark, data_dir, settings)
    return evaluation.compute_calibration(model, examples.split(TRAIN, VALID))


def feature_importances(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the classifier's top 20 features, ranked by gain."""
    _, model = _fit_model(spark, data_dir, settings)
    ranked = [(rank, *entry) for rank, entry in enumerate(model.importances(), start=1)]
    return create_local_df(spark, ranked, "rank int, feature string, importance double")


def explain_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each feature's contribution to the predicted log-odds for every unlabeled play."""
    examples, model = _fit_model(spark, data_dir, settings)
    return explain(model, examples.split(TEST))


def boosting_curve(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return train and validation AUC per boosting round, to show where performance plateaus."""
    examples, model = _fit_model(spark, data_dir, settings)
    return evaluation.compute_boosting_curve(model, examples.split(TRAIN, VALID))


def model_quality_by_user(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Evaluate the classifier for each listener in the validation split."""
    examples = _build_examples(spark, data_dir).staged(USER)
    model = fit(examples.split(TRAIN), examples.inputs, settings)
    return evaluation.evaluate_by_listener(
        model, examples.split(TRAIN), examples.split(VALID)
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Refit without each feature group and return the drop in validation AUC."""
    return experiments.run_ablation(_build_examples(spark, data_dir).staged(), settings)


def skip_history_gain(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure whether per-listener skip history features improve the classifier."""
    codes_folder = new_staging_path(spark, "codes")
    examples = Examples.build_with_skip_history(
        *_read_inputs(spark, data_dir), codes_folder
    )
    return experiments.evaluate_skip_history_gain(examples.staged(), settings)


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest the classifier on the last three months, training only on earlier plays."""
    return experiments.backtest(_build_examples(spark, data_dir).staged("ts"), settings)


def score_new_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit and save a model on the logs, then score the export's new plays with the saved model."""
    output_dir = output_dir or new_staging_path(spark, "scoring")
    store = _create_model_store(spark, output_dir)
    examples, _ = _fit_model(spark, data_dir, settings, store)
    export = read_feed(spark, data_dir)
    logged_plays = read_all_plays(spark, data_dir)
    scored = scoring.score_export(export, logged_plays, examples.catalogs, store)
    known_target = F.expr("IF(is_test, NULL, target) AS target")
    results = stage(scored.select(PLAY_ID, known_target, "pred_proba"))
    write_predictions(results, f"{output_dir}/predictions")
    return results


def retrain_and_promote_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(max_depth=3),
) -> DataFrame:
    """Merge the export, retrain, and promote the candidate only if it beats the live model."""
    output_dir = output_dir or new_staging_path(spark, "retraining")
    store = _create_model_store(spark, output_dir)
    play_log = merges.play_log(spark, f"{output_dir}/play_log")
    plays, *catalogs = _read_inputs(spark, data_dir)

    def train_current() -> Contender:
        current = Contender.train(plays, *catalogs, store, settings)
        if store.live() is None:
            store.publish(current.release)
        return current

    def train_candidate() -> Contender:
        play_log.replace(plays, version=0)
        merges.merge_export(play_log, read_feed(spark, data_dir))
        return Contender.train(
            play_log.read_for_many_passes(), *catalogs, store, settings
        )

    return promote_best_model(
        store, *run_concurrently(spark, [train_current, train_candidate])
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their time-of-day listening patterns."""
    return segment_listeners(read_all_plays(spark, data_dir))


def _get_input_signature(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> str:
    return compute_input_signature(
        spark, *[table_path(data_dir, name) for name in tables]
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_all_plays(spark, data_dir), *read_stored_catalogs(spark, data_dir)]


def _create_model_store(spark: SparkSession, output_dir: str | None) -> ModelStore:
    return ModelStore(
        spark, f"{output_dir or new_staging_path(spark, 'training')}/model"
    )


def _build_examples(
    spark: SparkSession, data_dir: str, codes_folder: str | None = None
) -> Examples:
    return Examples.build(
        *_read_inputs(spark, data_dir), codes_folder or new_staging_path(spark, "codes")
    )


def _fit_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    store: ModelStore | None = None,
) -> tuple[Examples, SkipModel]:
    """Build examples, fit a model on the train split, and publish it to `store` if given."""
    codes_folder = store and store.new_codes_folder()
    examples = _build_examples(spark, data_dir, codes_folder).staged()
    model = fit(examples.split(TRAIN), examples.inputs, settings)
    if store:
        store.publish(store.save(model, codes_folder))
    return examples, model
