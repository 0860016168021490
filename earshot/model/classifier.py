"""The skip classifier: MLlib's gradient-boosted trees with logistic loss and no early stopping.

On large training sets the trees are grown from packed rows; see `earshot.model.boosting`.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from earshot.model import boosting
from earshot.model.inputs import VECTOR, ModelInputs
from earshot.model.memory import room_to_fit
from earshot.operators.sampling import sample_at_most
from earshot.schemas import PLAY_ID
from earshot.storage import files
from earshot.storage.workspace import get_shared_dir

SEED = 1234
TOP_FEATURES = 20

# Every tree level scans all partitions, so tiny partitions are mostly overhead. Partition count and
# size therefore grow together, starting from a single partition of this many rows.
SINGLE_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 2_000_000


@dataclass(frozen=True)
class Settings:
    """Settings for one fit. `subsample` and `colsample` are the row and feature sampling fractions.

    `partitions` is derived from the training row count by default; a fitted model's settings record
    the value used. If `max_rows` is set, training uses a deterministic sample of at most that many
    feature rows.
    """

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.2
    subsample: float = 0.8
    colsample: float = 1.0
    min_child_weight: int = 5
    max_bins: int = 64
    seed: int = SEED
    partitions: int | None = None
    max_rows: int | None = None

    def learner(self) -> GBTClassifier:
        return GBTClassifier(
            featuresCol=VECTOR,
            labelCol="target",
            lossType="logistic",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample)),
            # Child weight is the sum of logistic Hessians, and each row contributes at most 0.25.
            minInstancesPerNode=4 * self.min_child_weight,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class SkipModel:
    classifier: GBTClassificationModel
    inputs: ModelInputs
    settings: Settings

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `pred_proba`, the probability that the play is ended by the forward button."""
        scored_df = self.classifier.transform(self.inputs.with_vector(rows))
        return scored_df.select(
            *rows.columns, vector_to_array("probability")[1].alias("pred_proba")
        )

    def importances(self, top: int = TOP_FEATURES) -> list[tuple[str, float]]:
        """Return the `top` features by normalized split gain, breaking ties by name."""
        scores = self.classifier.featureImportances.toArray().tolist()
        return sorted(
            zip(self.inputs.names, scores), key=lambda item: (-item[1], item[0])
        )[:top]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the trees, settings and feature names, overwriting any existing model."""
        self.classifier.write().session(spark).overwrite().save(
            f"{model_dir}/classifier"
        )
        metadata = {"settings": asdict(self.settings), "inputs": asdict(self.inputs)}
        files.write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SkipModel":
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        return cls(
            GBTClassificationModel.read()
            .session(spark)
            .load(f"{model_dir}/classifier"),
            ModelInputs(
                **{field: tuple(names) for field, names in metadata["inputs"].items()}
            ),
            Settings(**metadata["settings"]),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labeled feature rows cached for reuse across fits.

    Features are cached as columns, which compress far better than assembled vectors. For large
    datasets only the bin indices are cached, in `binned`, and `rows` is left uncached.
    """

    rows: DataFrame
    inputs: ModelInputs
    partitions: int
    row_count: int
    binned: boosting.BinnedRows | None = None

    def fit(self, settings: Settings) -> SkipModel:
        """Fit a model. Concurrent fits are queued if there is not enough memory for all of them."""
        spark = self.rows.sparkSession
        learner = settings.learner()
        is_packed = self.binned is not None
        with room_to_fit(spark, self.row_count, len(self.inputs.names), is_packed):
            if is_packed:
                with self._binned_for(learner) as binned:
                    gbt_model = boosting.fit_packed(binned, self.inputs, learner)
            else:
                gbt_model = learner.fit(
                    self.inputs.with_vector(self.rows).select("target", VECTOR)
                )
        return SkipModel(
            gbt_model, self.inputs, replace(settings, partitions=self.partitions)
        )

    def _binned_for(
        self, learner: GBTClassifier
    ) -> AbstractContextManager[boosting.BinnedRows]:
        if self.binned.suit(learner):
            return nullcontext(self.binned)
        return boosting.binned_rows(
            self.rows, self.row_count, self.partitions, self.inputs, learner
        )


@contextmanager
def training_set(
    rows: DataFrame, inputs: ModelInputs, settings: Settings
) -> Iterator[TrainingSet]:
    """Cache materialized feature rows for fitting on `inputs` or any subset of them.

    The learner samples rows by their position within a partition, so rows are partitioned and
    sorted by ID, with a default partition count that depends only on the row count. This makes fits
    reproducible across clusters and input partitionings, even if a lost partition is recomputed.
    """
    # Set up the checkpoint directory so the learner can truncate its lineage every ten trees.
    get_shared_dir(rows.sparkSession)
    if settings.max_rows:
        rows = sample_at_most(rows, PLAY_ID, settings.max_rows, settings.seed)
    row_count = rows.count()
    partitions = settings.partitions or _choose_num_partitions(row_count)
    if boosting.should_pack_rows(rows.sparkSession, row_count):
        learner = settings.learner()
        with boosting.binned_rows(
            rows, row_count, partitions, inputs, learner
        ) as binned:
            yield TrainingSet(rows, inputs, partitions, row_count, binned)
        return
    partitioned_df = boosting.assign_positions_by_id(rows, partitions)
    cached_df = partitioned_df.select("target", *inputs.columns).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Materialize the cache with count() so concurrent fits don't compute the same partitions.
        yield TrainingSet(cached_df, inputs, partitions, cached_df.count())
    finally:
        cached_df.unpersist()


def fit(rows: DataFrame, inputs: ModelInputs, settings: Settings) -> SkipModel:
    """Fit one model on `rows`."""
    with training_set(rows, inputs, settings) as train_set:
        return train_set.fit(settings)


def _choose_num_partitions(rows: int) -> int:
    return math.ceil(
        max(1, math.sqrt(rows / SINGLE_PARTITION_ROWS), rows / MAX_PARTITION_ROWS)
    )
