"""Per-play feature contributions for the classifier's predictions.

Each tree node's value is the mean over the training rows that reached it. Along a play's decision
path, each change in that value is attributed to the split feature. The root values and all
contributions therefore sum exactly to the play's log-odds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.literals import string_array_literal
from earshot.model.classifier import SkipModel
from earshot.schemas import PLAY_ID
from earshot.storage.workspace import new_staging_path

# MLlib's log-odds are twice the weighted sum of the tree predictions.
_LOG_ODDS_PER_MARGIN = 2


def explain(model: SkipModel, df: DataFrame) -> DataFrame:
    """Return each play's `pred_proba`, `base` log-odds, feature `contributions` and `top_feature`.

    Feature names are stored in the metadata of `contributions`. The top feature has the largest
    absolute contribution; ties go to the first.
    """
    spark = df.sparkSession
    trees = _load_node_tables(spark, model)
    # Safe to broadcast: the hyperparameters bound the size of the trees.
    broadcast_trees = spark.sparkContext.broadcast(trees)
    feature_names = model.inputs.names
    num_features = len(feature_names)

    # Nested so that it is serialized with the job and executors don't need the package installed.
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        features = vectors.flatten().to_numpy().reshape(-1, num_features)
        contribs = np.zeros_like(features)
        for values, left, right, split_features, thresholds in broadcast_trees.value:
            row_indices = np.arange(len(features))
            nodes = np.zeros(len(features), np.int64)
            while (is_internal := left[nodes] >= 0).any():
                row_indices = row_indices[is_internal]
                nodes = nodes[is_internal]
                goes_left = (
                    features[row_indices, split_features[nodes]] <= thresholds[nodes]
                )
                children = np.where(goes_left, left[nodes], right[nodes])
                contribs[row_indices, split_features[nodes]] += (
                    values[children] - values[nodes]
                )
                nodes = children
        return pa.ListArray.from_arrays(
            np.arange(0, contribs.size + 1, num_features), contribs.ravel()
        )

    contributions = F.arrow_udf(compute_contributions, "array<double>")(
        model.inputs.array()
    )
    magnitudes = F.transform("contributions", lambda x: F.abs(x))
    top_feature = F.element_at(
        string_array_literal(feature_names),
        F.array_position(magnitudes, F.array_max(magnitudes)).cast("int"),
    )
    explained_df = model.score(df).select(
        PLAY_ID,
        "pred_proba",
        F.lit(float(sum(values[0] for values, *_ in trees))).alias("base"),
        contributions.alias("contributions", metadata={"names": list(feature_names)}),
    )
    return explained_df.withColumn("top_feature", top_feature)


def _load_node_tables(
    spark: SparkSession, model: SkipModel
) -> list[tuple[np.ndarray, ...]]:
    """Load each tree's node arrays: log-odds value, left and right child, feature and threshold.

    MLlib exposes tree nodes to Python only through the saved model's Parquet data.
    """
    model_path = new_staging_path(spark, "trees")
    model.classifier.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    columns = "prediction", "leftChild", "rightChild", "split.featureIndex"
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    table = (
        nodes_df.select("treeID", "id", *columns, threshold)
        .orderBy("treeID", "id")
        .toArrow()
    )
    tree_ids, _, values, *split_columns = (
        column.to_numpy() for column in table.columns
    )
    values = (
        _LOG_ODDS_PER_MARGIN * values * np.array(model.classifier.treeWeights)[tree_ids]
    )
    tree_offsets = np.flatnonzero(np.diff(tree_ids)) + 1
    return list(
        zip(*[np.split(column, tree_offsets) for column in (values, *split_columns)])
    )
