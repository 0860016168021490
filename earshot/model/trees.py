"""Fitted trees and their conversion to an MLlib model via MLlib's persistence format."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrameWriter, SparkSession

from earshot.model.histograms import Tests, variance
from earshot.session import create_local_df, run_concurrently
from earshot.storage import files
from earshot.storage.workspace import new_staging_path

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


@dataclass(frozen=True)
class Split:
    """Rows whose feature at index `place` is <= `threshold` go to `left`, others to `left + 1`."""

    place: int
    last_bin: int
    threshold: float
    gain: float
    left: int


@dataclass
class Tree:
    """A regression tree: per-node residual stats (count, sum, sum of squares) and splits."""

    weight: float
    totals: list[np.ndarray] = field(default_factory=lambda: [np.zeros(3)])
    splits: dict[int, Split] = field(default_factory=dict)

    def tests(self) -> Tests:
        return {
            node: (split.place, split.last_bin, split.left)
            for node, split in self.splits.items()
        }

    def means(self) -> list[float]:
        return [
            float(total / count) if count else 0.0 for count, total, _ in self.totals
        ]

    def outputs(self) -> list[float]:
        return [mean * self.weight for mean in self.means()]


def to_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    estimator: GBTClassifier,
    num_features: int,
) -> GBTClassificationModel:
    """Convert `trees` to an MLlib model with `estimator`'s params and `num_features` features."""
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict) -> dict:
        return {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": num_features,
            "numTrees": len(trees),
        }

    model_metadata = build_metadata(
        "classification.GBTClassificationModel", estimator_params
    )
    tree_metadata = json.dumps(
        build_metadata("regression.DecisionTreeRegressionModel", {})
    )
    tree_rows = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_node_rows(tree)
    ]
    model_path = new_staging_path(spark, "trees")

    def create_writer(rows: list, schema: str) -> DataFrameWriter:
        return create_local_df(spark, rows, schema).coalesce(1).write

    write_tasks = (
        lambda: create_writer([(json.dumps(model_metadata),)], "value string").text(
            f"{model_path}/metadata"
        ),
        lambda: create_writer(tree_rows, _TREES_SCHEMA).parquet(
            f"{model_path}/treesMetadata"
        ),
        lambda: create_writer(node_rows, _NODES_SCHEMA).parquet(f"{model_path}/data"),
    )
    try:
        run_concurrently(spark, write_tasks)
        return GBTClassificationModel.read().session(spark).load(model_path)
    finally:
        file_system, hadoop_path = files.hadoop_path(spark, model_path)
        file_system.delete(hadoop_path, True)


def _to_node_rows(tree: Tree) -> list[tuple]:
    node_rows = []
    for node, (stats, mean) in enumerate(zip(tree.totals, tree.means())):
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if split := tree.splits.get(node):
            split_fields = (
                split.gain,
                split.left,
                split.left + 1,
                (split.place, [split.threshold], -1),
            )
        impurity = float(variance(stats)) if stats[0] else 0.0
        node_rows.append(
            (node, mean, impurity, stats.tolist(), int(stats[0]), *split_fields)
        )
    return node_rows
