"""Predict skip probabilities for new raw logs with the model from an earlier prediction run."""

from pyspark.sql import DataFrame, SparkSession

from earshot.features.enrichment import Catalogs
from earshot.features.table import CATALOG_COLUMNS
from earshot.jobs.prediction import read_loaded_tables
from earshot.model.scoring import score_export
from earshot.model.store import ModelStore
from earshot.sources.play_logs import STANDARD_FORMAT, LogFormat, load_logs
from earshot.sources.sinks import write_predictions
from earshot.storage.workspace import staging_scope


@staging_scope()
def score_files(
    spark: SparkSession,
    logs: DataFrame | str,
    run_dir: str,
    output_dir: str,
    log_format: LogFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Score every play in `logs` that is new to the run in `run_dir`, without retraining.

    `run_dir` is the output folder of `predict_from_files`. It supplies the model, its encodings,
    the catalogs and the users' play history, and is never modified. Under `output_dir`, predictions
    are written to `predictions`, and typed plays and rejected lines to `scored`.
    """
    historical_plays, tracks, episodes = read_loaded_tables(spark, run_dir)
    new_plays = load_logs(spark, logs, f"{output_dir}/scored", log_format).plays
    catalogs = Catalogs.of(tracks, episodes, CATALOG_COLUMNS)
    predictions = score_export(
        new_plays, historical_plays, catalogs, ModelStore(spark, f"{run_dir}/model")
    )
    return write_predictions(predictions, f"{output_dir}/predictions")
