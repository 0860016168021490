"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht 2007), which makes the fit
linear: each task computes partial sums of the normal equations, whose size is independent of the
data. Isotonic regression then calibrates the ridge scores into probabilities. It is fitted on
leave-one-out scores, so it needs no separate calibration set and avoids in-sample bias.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import valid_utf8_text, packed, make_text_udf, unpack_rows
from earshot.llm.text_statistics import STATISTICS, build_char_class_table, statistics
from earshot.operators.lookup import Lookup, attach
from earshot.operators.reshape import evaluate_once
from earshot.operators.sampling import sample_at_most
from earshot.storage.workspace import stage, stage_with_metrics

# Floor on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.02
_ROWS_PER_TASK = 20_000
# Ridge scores are binned into this many steps between 0 and 1 before calibration.
_CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class KernelConfig:
    """`bandwidth` is in standard deviations of the statistics; `ridge` is the L2 penalty."""

    features: int = 384
    bandwidth: float = 5.0
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose dot products approximate the Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, config: KernelConfig, stddevs: np.ndarray) -> "FourierFeatures":
        rng = np.random.default_rng(config.seed)
        normal_samples = rng.standard_normal((len(stddevs), config.features))
        phases = rng.uniform(0, 2 * math.pi, config.features)
        return cls(normal_samples / (config.bandwidth * stddevs[:, None]), phases)

    def of(self, text_stats: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            text_stats @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model centred on `prior`, the mean training label, with its calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. The text must not be null."""
        char_classes = build_char_class_table()

        def predict_quality(texts: pa.Array) -> pa.Array:
            text_stats = np.array(
                [statistics(text.as_py(), char_classes) for text in texts]
            )
            raw_scores = (
                self.prior
                + self.features.of(text_stats.reshape(-1, len(STATISTICS)))
                @ self.weights
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities).round(9)
            )

        return F.arrow_udf(predict_quality, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: KernelConfig = KernelConfig(),
    max_labels: int = 1_000_000,
) -> QualityModel | None:
    """Train a model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    If more than `max_labels` ids are labelled, a deterministic sample of that size is used. Labels
    with a null id or value are ignored, multiple labels for one id are averaged, and duplicate
    documents each count. Returns None if no document has a label.
    """
    labels = labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    labels = stage(labels.groupBy("doc_id").agg(F.avg("quality").alias("label")))
    sampled_labels = Lookup.of(
        sample_at_most(labels, "doc_id", max_labels, config.seed), "doc_id"
    )
    labelled_docs = attach(
        docs.select("doc_id", "text"), sampled_labels, spread_by=["text"]
    )
    text_stats_udf = make_text_udf(
        partial(statistics, classes=build_char_class_table()), "array<double>"
    )
    text_stats = text_stats_udf(valid_utf8_text()).alias("figures")
    examples, metrics = stage_with_metrics(
        labelled_docs.dropna(subset="label").select(text_stats, "label"),
        rows=F.count("*"),
        prior=F.avg("label"),
        **{
            name: F.stddev_pop(F.col("figures")[i]) for i, name in enumerate(STATISTICS)
        },
    )
    if not metrics["rows"]:
        return None
    examples = examples.coalesce(math.ceil(metrics["rows"] / _ROWS_PER_TASK))
    stddevs = np.maximum([metrics[name] for name in STATISTICS], _MIN_STDDEV)
    features = FourierFeatures.draw(config, stddevs)
    prior = metrics["prior"]

    equations = _compute_normal_equations(examples, features, prior)
    gram_inverse = np.linalg.inv(
        equations[:, :-1] + config.ridge * np.eye(config.features)
    )
    weights = gram_inverse @ equations[:, -1]
    calibration_curve = _fit_calibration_curve(
        examples, features, prior, weights, gram_inverse
    )
    return QualityModel(features, weights, prior, *calibration_curve)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add a `score` column between 0 and 1, computed only from each document's full text.

    Null texts are scored as empty texts. If `model` is None, every document scores 1. All rows,
    including duplicates, and all columns are preserved, except that an existing `score` is
    replaced. Empty input gives an empty result.
    """
    return docs.withColumn("score", _score_column(model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving the input columns."""
    # A plain filter would be pushed down to the scan, below any repartitioning.
    scored = packed(docs, score=evaluate_once(_score_column(model)))
    return unpack_rows(scored.filter(F.col("score") >= threshold))


def _score_column(model: QualityModel | None) -> Column:
    return model.score(valid_utf8_text()) if model else F.lit(1.0)


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    text_stats = batch["figures"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features.of(text_stats), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the Gram matrix of the features, with the right-hand side appended as a column."""
    num_features = len(features.phases)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            inputs, labels = _build_design_matrix(batch, features)
            sums += inputs.T @ np.column_stack([inputs, labels - prior])
        yield pa.record_batch(
            {"equation": np.arange(num_features), "terms": list(sums)}
        )

    rows = (
        examples.mapInArrow(sum_partition, "equation bigint, terms array<double>")
        .groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")).alias("terms"))
        .collect()
    )
    return np.array(
        [row.terms.toArray() for row in sorted(rows, key=lambda row: row.equation)]
    )


def _fit_calibration_curve(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve from ridge scores to probabilities and return its breakpoints."""

    def compute_leave_one_out_scores(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, labels = _build_design_matrix(batch, features)
            leverage = (inputs @ gram_inverse * inputs).sum(axis=1)
            raw_scores = labels - (labels - prior - inputs @ weights) / (1 - leverage)
            bins = np.rint(raw_scores.clip(0, 1) * _CALIBRATION_STEPS)
            yield pa.record_batch({"raw": bins / _CALIBRATION_STEPS, "label": labels})

    binned_scores = stage(
        examples.mapInArrow(compute_leave_one_out_scores, "raw double, label double")
        .groupBy("raw")
        .agg(F.avg("label").alias("label"), F.count("*").alias("rows"))
    )
    calibrator = IsotonicRegression(featuresCol="raw", weightCol="rows").fit(
        binned_scores.coalesce(1)
    )
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()
