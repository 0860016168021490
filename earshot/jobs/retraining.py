"""Champion/challenger evaluation of the live model against one trained on newer data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.features.dictionary import CATALOG_CATEGORIES, code_column
from earshot.features.holdout import TRAIN, VALID
from earshot.features.table import (
    CATALOG_NUMERIC_COLUMNS,
    ENCODED_COLUMNS,
    OS_INDEX_COLUMN,
)
from earshot.model.classifier import Settings, fit
from earshot.model.evaluation import overall_auc
from earshot.model.inputs import Examples
from earshot.model.store import ModelStore, ModelVersion
from earshot.schemas import PLAY_ID
from earshot.session import create_local_df, run_concurrently
from earshot.storage import files
from earshot.storage.workspace import stage_with_metrics

_COMPARISON_SCHEMA = (
    "model string, n_trees int, train_plays bigint, eval_plays bigint, positives bigint, "
    "auc double, is_live boolean"
)
# The encoder's input and output columns.
_UNENCODED_COLUMNS = (
    "platform_os",
    *[name for name in ENCODED_COLUMNS if name not in CATALOG_CATEGORIES],
)
_ENCODED_FEATURES = (
    OS_INDEX_COLUMN,
    *map(code_column, ENCODED_COLUMNS),
    *CATALOG_NUMERIC_COLUMNS,
)


@dataclass(frozen=True)
class Contender:
    """A saved model version and the dataset that supplied its training split."""

    release: ModelVersion
    examples: Examples

    @classmethod
    def train(
        cls,
        plays: DataFrame,
        tracks: DataFrame,
        episodes: DataFrame,
        store: ModelStore,
        settings: Settings,
    ) -> "Contender":
        """Fit a model and save it with its own encodings, without publishing it."""
        encoder_dir = store.new_codes_folder()
        examples = Examples.build(plays, tracks, episodes, encoder_dir).staged(
            *_UNENCODED_COLUMNS
        )
        model = fit(examples.split(TRAIN), examples.inputs, settings)
        return cls(store.save(model, encoder_dir), examples)


def promote_best_model(
    store: ModelStore, current: Contender, candidate: Contender
) -> DataFrame:
    """Publish the candidate if its AUC is strictly higher, and the current model otherwise.

    Each model is loaded from the store with its own encoder and evaluated on the candidate's
    validation split, excluding plays that the current model was trained on. The comparison is
    returned, and is recorded in the store before the selected model is published.
    """
    spark, examples = store.spark, candidate.examples
    in_validation_range = F.col(PLAY_ID) >= examples.holdout.first_valid_id
    current_train_ids = (
        current.examples.split(TRAIN).filter(in_validation_range).select(PLAY_ID)
    )
    eval_df, counts = stage_with_metrics(
        examples.split(VALID)
        .join(current_train_ids, PLAY_ID, "left_anti")
        .drop(*_ENCODED_FEATURES),
        eval_plays=F.count("*"),
        positives=F.count_if(F.col("target") == 1),
    )

    def evaluate(name: str, contender: Contender) -> dict:
        model, encoder = store.load(contender.release)
        return {
            "model": name,
            "n_trees": model.settings.n_trees,
            "train_plays": contender.examples.holdout.sizes[TRAIN],
            "eval_plays": counts["eval_plays"],
            "positives": counts["positives"],
            "auc": overall_auc(model, encoder.encode(eval_df, examples.catalogs)),
        }

    current_metrics, candidate_metrics = run_concurrently(
        spark,
        [
            partial(evaluate, "current", current),
            partial(evaluate, "candidate", candidate),
        ],
    )
    is_better = (
        None not in (current_metrics["auc"], candidate_metrics["auc"])
        and candidate_metrics["auc"] > current_metrics["auc"]
    )
    comparison = [
        current_metrics | {"is_live": not is_better},
        candidate_metrics | {"is_live": is_better},
    ]
    files.write_json(
        spark, f"{store.folder}/decisions/{candidate.release.trees}.json", comparison
    )
    store.publish((candidate if is_better else current).release)
    return create_local_df(
        spark, [list(row.values()) for row in comparison], _COMPARISON_SCHEMA
    )
