"""Train a model on plays and catalogs and predict a skip probability for every unlabeled play.

The output folder contains `features`, the best `model` with its category encodings, `report.json`,
the `predictions` as CSV, and the `progress` checkpoints used to resume an interrupted run.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.features.context import add_labels
from earshot.features.holdout import TEST, TRAIN, VALID, Holdout
from earshot.features.table import FEATURE_TABLE_COLUMNS, Encoder, build_features
from earshot.model.classifier import SEED, SkipModel
from earshot.model.evaluation import overall_auc
from earshot.model.inputs import ModelInputs
from earshot.model.search import FULL_SEARCH, SearchResult, SearchSpace, search
from earshot.model.store import ModelStore
from earshot.operators.sampling import sample_at_most, sample_fraction
from earshot.reports.quality import enriched_null_counts
from earshot.schemas import PLAY_ID
from earshot.session import run_concurrently
from earshot.sources.catalogs import (
    CATALOG_KINDS,
    CatalogKind,
    load_catalog,
    read_catalog_files,
)
from earshot.sources.play_logs import (
    STANDARD_FORMAT,
    LogFormat,
    is_training_file,
    load_logs,
)
from earshot.sources.sinks import write_predictions, write_table
from earshot.storage import files
from earshot.storage.progress import Progress
from earshot.storage.workspace import staging_scope

log = logging.getLogger(__name__)

_LOADED_TABLES = ("plays", "track_catalog", "episode_catalog")
_REJECT_TABLES = ("rejected_lines", "unreadable_tracks", "unreadable_episodes")


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading the raw files. By default nothing is sampled.

    For a cheap trial run, `sample_fraction` samples the plays from training files, and
    `max_catalog_files` limits the number of catalog files (0 means no limit).
    """

    log_format: LogFormat = STANDARD_FORMAT
    kinds: tuple[CatalogKind, CatalogKind] = CATALOG_KINDS
    sample_fraction: float = 1.0
    max_catalog_files: int = 0
    seed: int = SEED


DEFAULT_LOAD_OPTIONS = LoadOptions()


class TrainingRun:
    """Writes features and encodings to an output folder, unless `progress` marks them as done."""

    def __init__(
        self,
        plays: DataFrame,
        tracks: DataFrame,
        episodes: DataFrame,
        output_dir: str,
        progress: Progress,
    ):
        spark = plays.sparkSession
        features_dir = f"{output_dir}/features"
        self.progress = progress
        self.store = ModelStore(spark, f"{output_dir}/model")

        def write_features() -> str:
            encoder_dir = self.store.new_codes_folder()
            features = build_features(plays, tracks, episodes, encoder_dir)
            write_table(features.rows.select(*FEATURE_TABLE_COLUMNS), features_dir)
            return encoder_dir

        @staging_scope()
        def prepare_training_data() -> list:
            steps = write_features, lambda: asdict(Holdout.of(add_labels(plays)))
            return run_concurrently(spark, steps)

        self.codes_folder, holdout_fields = progress.once(
            "features", prepare_training_data
        )
        self.holdout = Holdout(**holdout_fields)
        self.inputs = ModelInputs.of(Encoder.load(spark, self.codes_folder))
        self.rows = self.holdout.assign(spark.read.parquet(features_dir))

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(self.rows.split == name)

    def search(self, space: SearchSpace) -> SearchResult:
        return search(
            self.split(TRAIN), self.split(VALID), self.inputs, self.progress, space
        )

    def publish(self, model: SkipModel) -> None:
        """Save and publish a model trained on these features, together with their encodings."""
        self.store.publish(self.store.save(model, self.codes_folder))


def predict_from_files(
    spark: SparkSession,
    logs: DataFrame | str,
    catalog: DataFrame | str,
    output_dir: str,
    space: SearchSpace = FULL_SEARCH,
    loading: LoadOptions = DEFAULT_LOAD_OPTIONS,
    signature: str | None = None,
) -> DataFrame:
    """Load raw logs and catalog files from folders or DataFrames, then run `train_and_predict`.

    The typed tables, rejected lines and unreadable files are written to the `loaded` subfolder.
    """
    loaded_dir = f"{output_dir}/loaded"
    progress = _create_progress_tracker(spark, output_dir, signature).depending_on(
        loading
    )
    row_counts = progress.once(
        "load", partial(_load, spark, logs, catalog, loaded_dir, loading)
    )
    plays, tracks, episodes = read_loaded_tables(spark, output_dir)
    if loading.sample_fraction != 1:
        training_plays = plays.filter(is_training_file())
        other_plays = plays.filter(~is_training_file())
        sampled_plays = sample_fraction(
            training_plays, PLAY_ID, loading.sample_fraction, loading.seed
        )
        plays = sampled_plays.union(other_plays)

    def describe_inputs() -> dict:
        null_counts = (
            enriched_null_counts(plays, tracks, episodes).drop("total").collect()
        )
        return {"row_counts": row_counts, "null_counts": dict(null_counts)}

    return train_and_predict(
        plays, tracks, episodes, output_dir, space, progress.signature, describe_inputs
    )


def train_and_predict(
    plays: DataFrame,
    tracks: DataFrame,
    episodes: DataFrame,
    output_dir: str,
    space: SearchSpace = FULL_SEARCH,
    signature: str | None = None,
    describe_inputs: Callable[[], dict] = dict,
) -> DataFrame:
    """Build features, tune hyperparameters, and return the predictions written to CSV.

    `signature` identifies the inputs (see `compute_input_signature`). A run with the same signature
    and output folder skips completed steps; without a signature, every step is rerun.
    The result of `describe_inputs` is added to the report.
    """
    spark = plays.sparkSession
    progress = _create_progress_tracker(spark, output_dir, signature)
    run = TrainingRun(plays, tracks, episodes, output_dir, progress)
    train_df = run.split(TRAIN)
    test_df = run.split(TEST)
    search_result, input_stats = run_concurrently(
        spark,
        [lambda: run.search(space), lambda: progress.once("inputs", describe_inputs)],
    )
    best_model_progress = progress.depending_on(search_result.best.settings)
    _, train_auc, predictions = run_concurrently(
        spark,
        [
            lambda: run.publish(search_result.model),
            lambda: best_model_progress.once(
                "train-auc", lambda: overall_auc(search_result.model, train_df)
            ),
            lambda: write_predictions(
                search_result.model.score(test_df), f"{output_dir}/predictions"
            ),
        ],
    )
    report = {
        **input_stats,
        "split_sizes": run.holdout.sizes,
        "best_trial": search_result.best.number,
        "best_settings": asdict(search_result.best.settings),
        "train_auc": train_auc,
        "valid_auc": search_result.best.valid_auc,
        "feature_importances": dict(search_result.model.importances()),
    }
    files.write_json(spark, f"{output_dir}/report.json", report)
    log.info("prediction report: %s", json.dumps(report, indent=2))
    return predictions


def read_loaded_tables(spark: SparkSession, output_dir: str) -> list[DataFrame]:
    """Read the typed plays, tracks and episodes written by `predict_from_files`."""
    return [
        spark.read.parquet(f"{output_dir}/loaded/{name}") for name in _LOADED_TABLES
    ]


def _load(
    spark: SparkSession,
    logs: DataFrame | str,
    catalog: DataFrame | str,
    folder: str,
    loading: LoadOptions,
) -> dict[str, int]:
    """Write the typed tables and the reject tables, and return the row count of each."""
    documents = read_catalog_files(spark, catalog)
    if loading.max_catalog_files:
        documents = sample_at_most(
            documents, "file_name", loading.max_catalog_files, loading.seed
        )
    catalog_tasks = [
        partial(load_catalog, spark, documents, kind, folder) for kind in loading.kinds
    ]
    run_concurrently(
        spark,
        [partial(load_logs, spark, logs, folder, loading.log_format), *catalog_tasks],
    )

    def count_rows(name: str) -> tuple[str, int]:
        return name, spark.read.parquet(f"{folder}/{name}").count()

    return dict(
        run_concurrently(
            spark,
            [partial(count_rows, name) for name in (*_LOADED_TABLES, *_REJECT_TABLES)],
        )
    )


def _create_progress_tracker(
    spark: SparkSession, output_dir: str, signature: str | None
) -> Progress:
    return Progress(spark, f"{output_dir}/progress", signature or uuid.uuid4().hex)
