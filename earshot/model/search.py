"""Random search over the classifier's hyperparameters (Bergstra and Bengio 2012).

Trials are independent, so they run concurrently and an interrupted search can be resumed.
"""

import logging
import random
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from earshot.model.classifier import SEED, Settings, SkipModel, training_set
from earshot.model.evaluation import overall_auc
from earshot.model.inputs import ModelInputs
from earshot.session import create_local_df, run_concurrently
from earshot.storage.progress import Progress

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchSpace:
    """The number of trials and the inclusive range of each hyperparameter."""

    trials: int = 30
    n_trees: tuple[int, int] = (100, 799)
    max_depth: tuple[int, int] = (3, 9)
    learning_rate: tuple[float, float] = (0.01, 0.2)
    subsample: tuple[float, float] = (0.5, 0.8)
    colsample: tuple[float, float] = (0.5, 1.0)
    min_child_weight: tuple[int, int] = (5, 14)
    seed: int = SEED
    max_rows: int | None = None

    def draw(self) -> list[Settings]:
        """Sample each trial's hyperparameters. Increasing `trials` preserves earlier samples."""
        rng = random.Random(self.seed)

        def sample_int(low: int, high: int) -> int:
            return low + int(rng.random() * (high - low + 1))

        return [
            Settings(
                n_trees=sample_int(*self.n_trees),
                max_depth=sample_int(*self.max_depth),
                learning_rate=rng.uniform(*self.learning_rate),
                subsample=rng.uniform(*self.subsample),
                colsample=rng.uniform(*self.colsample),
                min_child_weight=sample_int(*self.min_child_weight),
                seed=self.seed,
                max_rows=self.max_rows,
            )
            for _ in range(self.trials)
        ]


FULL_SEARCH = SearchSpace()


@dataclass(frozen=True)
class Trial:
    number: int
    settings: Settings
    valid_auc: float | None


@dataclass(frozen=True)
class SearchResult:
    trials: list[Trial]
    best: Trial
    model: SkipModel

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial with its main hyperparameters, `valid_auc` and `is_best`."""
        get_params = attrgetter(
            "max_depth", "learning_rate", "subsample", "colsample", "n_trees"
        )
        rows = [
            (
                trial.number,
                *get_params(trial.settings),
                trial.valid_auc,
                trial is self.best,
            )
            for trial in self.trials
        ]
        schema = (
            "trial int, max_depth int, learning_rate double, subsample double, colsample double, "
            "n_trees int, valid_auc double, is_best boolean"
        )
        return create_local_df(spark, rows, schema)


def search(
    train_df: DataFrame,
    valid_df: DataFrame,
    inputs: ModelInputs,
    progress: Progress,
    space: SearchSpace = FULL_SEARCH,
    max_concurrency: int = 3,
) -> SearchResult:
    """Fit every trial on `train_df` and select the one with the highest AUC on `valid_df`.

    Ties go to the earlier trial. Each completed trial is checkpointed in `progress` with its model,
    so a resumed search skips completed trials and the best model is never refitted.
    """
    spark = train_df.sparkSession
    fitted_models: dict[int, SkipModel] = {}

    def get_model_path(number: int) -> str:
        return f"{progress.folder}/trial-{number}"

    trial_settings = dict(enumerate(space.draw(), start=1))
    checkpoints = {
        number: progress.depending_on(inputs, settings)
        for number, settings in trial_settings.items()
    }
    all_finished = all(
        checkpoint.has_finished(f"trial-{number}")
        for number, checkpoint in checkpoints.items()
    )
    with (
        nullcontext()
        if all_finished
        else training_set(train_df, inputs, trial_settings[1])
    ) as train_set:

        def fit_and_evaluate(number: int, settings: Settings) -> dict:
            fitted_models[number] = model = train_set.fit(settings)
            save_model = partial(model.save, spark, get_model_path(number))
            auc, _ = run_concurrently(
                spark, [partial(overall_auc, model, valid_df), save_model]
            )
            return {"settings": asdict(settings), "valid_auc": auc}

        def run_trial(number: int, settings: Settings) -> Trial:
            step = partial(fit_and_evaluate, number, settings)
            result = checkpoints[number].once(f"trial-{number}", step)
            log.info("trial %d: %s", number, result)
            return Trial(number, settings, result["valid_auc"])

        tasks = [
            partial(run_trial, *trial_args) for trial_args in trial_settings.items()
        ]
        trials = run_concurrently(spark, tasks, max_concurrency)

    best_trial = max(
        trials, key=lambda trial: -1.0 if trial.valid_auc is None else trial.valid_auc
    )
    best_model = fitted_models.get(best_trial.number) or SkipModel.load(
        spark, get_model_path(best_trial.number)
    )
    return SearchResult(trials, best_trial, best_model)
