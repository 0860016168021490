"""Histogram-based gradient boosting for large training sets, using packed arrays of bin indices.

MLlib stores several objects per training row, about 400 bytes in total, and iterates over them for
every tree level. A packed row takes about 55 bytes, and a level takes a few array operations: each
partition aggregates its rows into per-node histograms, which are shuffled by node to find the
splits. Only aggregates, splits and a fixed-size sample for the bin edges leave the executors.

Binning, row subsampling and feature subsampling use the same seeds as `GBTClassifier`, so both fit
the same trees, except where floating-point rounding breaks a tie between splits.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.features.table import OS_INDEX_COLUMN
from earshot.model import histograms
from earshot.model.inputs import ModelInputs
from earshot.model.trees import Split, Tree, to_gbt_model
from earshot.schemas import PLAY_ID

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(histograms)

# Below this row count, Python task startup overhead outweighs the benefit of packing.
MIN_PACKED_ROWS_SETTING = "spark.earshot.minPackedRows"
DEFAULT_MIN_PACKED_ROWS = 500_000

# Number of trees covered by each row's subsample bitmask. Repacking also truncates the lineage.
TREES_PER_PACKING = 25
BIN_EDGE_SAMPLE_ROWS = 10_000
# Each task processes several blocks or nodes. Task sizing does not affect the fitted trees.
MIN_TASK_ROWS = 250_000
MAX_TASK_ROWS = 1_000_000
NODES_PER_TASK = 12
# Above this row count, the larger sibling uses histogram subtraction (parent minus smaller one).
MAX_COUNTED_ROWS = 10_000

_EPSILON = np.finfo(float).eps


def should_pack_rows(spark: SparkSession, rows: int) -> bool:
    return rows > int(
        spark.conf.get(MIN_PACKED_ROWS_SETTING, str(DEFAULT_MIN_PACKED_ROWS))
    )


def assign_positions_by_id(rows: DataFrame, partitions: int) -> DataFrame:
    """Repartition and sort by play ID so that sampling is independent of the input partitioning."""
    return rows.repartition(partitions, PLAY_ID).sortWithinPartitions(PLAY_ID)


@dataclass(frozen=True)
class BinnedRows:
    """Training rows in sampling order, with `target`, `system` and all scalar features' `bins`."""

    rows: DataFrame
    row_count: int
    inputs: ModelInputs
    thresholds: Sequence[np.ndarray]
    seed: int
    max_bins: int

    def suit(self, learner: GBTClassifier) -> bool:
        """Return whether `learner` would produce the same bins."""
        return (self.seed, self.max_bins) == (learner.getSeed(), learner.getMaxBins())


@contextmanager
def binned_rows(
    rows: DataFrame,
    row_count: int,
    partitions: int,
    inputs: ModelInputs,
    learner: GBTClassifier,
) -> Iterator[BinnedRows]:
    """Bin and cache materialized feature rows for fitting on `inputs` or any subset of them.

    Binning happens map-side, so only the bin indices are shuffled, sorted and cached.
    """
    thresholds = _compute_bin_thresholds(rows, row_count, partitions, inputs, learner)
    bin_batch = partial(
        histograms.bin_rows, thresholds=thresholds[: len(inputs.scalars)]
    )
    os_index = F.coalesce(OS_INDEX_COLUMN, F.lit(-1)).alias("system")
    # A single array column transfers to Python much faster than one column per feature.
    scalars = F.array(*inputs.scalar_columns()).cast("array<double>").alias("scalars")
    features_df = rows.select(PLAY_ID, "target", os_index, scalars)
    schema = features_df.drop("scalars").schema.add("bins", "binary")
    binned_df = features_df.mapInArrow(lambda batches: map(bin_batch, batches), schema)
    cached_df = (
        assign_positions_by_id(binned_df, partitions)
        .drop(PLAY_ID)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # Materialize the cache with count() so concurrent fits don't compute the same partitions.
        yield BinnedRows(
            cached_df,
            cached_df.count(),
            inputs,
            thresholds,
            learner.getSeed(),
            learner.getMaxBins(),
        )
    finally:
        cached_df.unpersist()


def fit_packed(
    binned: BinnedRows, inputs: ModelInputs, learner: GBTClassifier
) -> GBTClassificationModel:
    """Fit the `learner`'s trees on all rows. `inputs` must be a subset of the binned features."""
    spark = binned.rows.sparkSession
    row_count = binned.row_count
    feature_indices = [binned.inputs.scalars.index(name) for name in inputs.scalars]
    os_thresholds = binned.thresholds[len(binned.inputs.scalars) :]
    thresholds = [
        *[binned.thresholds[index] for index in feature_indices],
        *os_thresholds,
    ]
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / MAX_TASK_ROWS / num_cores)
    num_tasks = min(num_waves * num_cores, math.ceil(row_count / MIN_TASK_ROWS))
    trees: list[Tree] = []
    cached_rdds: list[RDD] = []
    try:
        for tree_index in range(learner.getMaxIter()):
            if tree_index % TREES_PER_PACKING:
                blocks, pending_trees = cached_rdds[-1], trees[-1:]
            else:
                subsample_mask = _subsample_bitmask(learner, tree_index)
                blocks, pending_trees = (
                    _pack_partitions(
                        binned, feature_indices, subsample_mask, num_tasks
                    ),
                    trees,
                )
            encoded_trees = [(tree.tests(), tree.outputs()) for tree in pending_trees]
            blocks = blocks.map(partial(histograms.add_trees, trees=encoded_trees))
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            trees.append(_grow_tree(spark, blocks, thresholds, learner, tree_index))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return to_gbt_model(spark, trees, learner, len(inputs.names))


def _grow_tree(
    spark: SparkSession,
    blocks: RDD,
    thresholds: Sequence[np.ndarray],
    learner: GBTClassifier,
    tree_index: int,
) -> Tree:
    """Grow the tree at `tree_index`, running one Spark job per level."""
    tree = Tree(learner.getStepSize() if tree_index else 1.0)
    feature_subsets = _sample_feature_subsets(
        spark, len(thresholds), learner, tree_index
    )
    bin_counts = {
        feature: len(edges) + 1
        for feature, edges in enumerate(thresholds)
        if len(edges)
    }
    # Even if all features are constant, one is needed to compute the root's totals.
    bin_counts = bin_counts or {0: 2}
    frontier, siblings = [0], {}
    for depth in range(max(learner.getMaxDepth(), 1)):
        features_by_node = {node: next(feature_subsets) for node in frontier}
        keep_histograms = depth + 1 < learner.getMaxDepth()
        results = _find_best_splits(
            blocks,
            tree,
            tree_index,
            bin_counts,
            features_by_node,
            siblings,
            learner,
            keep_histograms,
        )
        children, siblings = [], {}
        for node in frontier:
            tree.totals[node], best_split, histogram = results[node]
            if best_split and depth < learner.getMaxDepth():
                gain, feature, last_bin, *child_totals = best_split
                left = len(tree.totals)
                threshold = float(thresholds[feature][last_bin])
                tree.splits[node] = Split(feature, last_bin, threshold, gain, left)
                tree.totals += child_totals
                children += left, left + 1
                smaller, larger = sorted(
                    children[-2:], key=lambda child: tree.totals[child][0]
                )
                if tree.totals[larger][0] > MAX_COUNTED_ROWS:
                    siblings[larger] = smaller, histogram
        impurities = {
            node: abs(histograms.variance(tree.totals[node])) for node in children
        }
        if not (
            frontier := [
                node for node in reversed(children) if impurities[node] >= _EPSILON
            ]
        ):
            break
    return tree


def _find_best_splits(
    blocks: RDD,
    tree: Tree,
    tree_index: int,
    bin_counts: histograms.BinCounts,
    features_by_node: Mapping[int, list[int]],
    siblings: Mapping[int, tuple[int, np.ndarray]],
    learner: GBTClassifier,
    keep_histograms: bool,
) -> dict[int, tuple]:
    """Run `histograms.find_best_split` for each node in `features_by_node`.

    With `keep_histograms`, the results also include the histograms of large nodes. `siblings` maps
    a node to its sibling and its parent's histogram, so its own can be derived by subtraction.
    """
    split_conditions = tree.tests()
    subsample_bit = tree_index % TREES_PER_PACKING
    node_totals = {node: tree.totals[node] for node in features_by_node if node}
    min_rows = learner.getMinInstancesPerNode()
    large_node_threshold = MAX_COUNTED_ROWS if keep_histograms else math.inf
    source_by_node = {
        node: siblings[node][0] if node in siblings else node
        for node in features_by_node
    }
    source_nodes = set(source_by_node.values())
    parent_histograms = blocks.context.broadcast(
        {node: histogram for node, (_, histogram) in siblings.items()}
    )

    def compute_partial_histograms(block: histograms.Block) -> Iterator[tuple]:
        for node, histogram in histograms.compute_node_histograms(
            block,
            subsample_bit,
            tree_index == 0,
            split_conditions,
            source_nodes,
            bin_counts,
        ):
            yield node, (block["number"], histogram)

    def find_group_splits(group: tuple) -> Iterator[tuple]:
        source = group[0]
        source_histogram = histograms.sum_histograms(group[1])
        for node in (
            node for node in features_by_node if source_by_node[node] == source
        ):
            histogram = (
                source_histogram
                if node == source
                else histograms.subtract_histogram(
                    parent_histograms.value[node], source_histogram
                )
            )
            result = histograms.find_best_split(
                histogram,
                bin_counts,
                features_by_node[node],
                node_totals.get(node),
                min_rows,
            )
            yield node, (
                *result,
                histogram if result[0][0] > large_node_threshold else None,
            )

    try:
        histograms_by_node = blocks.flatMap(compute_partial_histograms).groupByKey(
            math.ceil(len(source_nodes) / NODES_PER_TASK)
        )
        return histograms_by_node.flatMap(find_group_splits).collectAsMap()
    finally:
        parent_histograms.destroy()


def _pack_partitions(
    binned: BinnedRows,
    feature_indices: list[int],
    subsample_mask: Column,
    num_tasks: int,
) -> RDD:
    """Pack each partition into a numbered block and distribute the blocks evenly across tasks."""
    scalar_thresholds = binned.thresholds[: len(binned.inputs.scalars)]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := histograms.pack_block(batches, scalar_thresholds, feature_indices):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    with_mask_df = binned.rows.withColumn("draws", subsample_mask)
    blocks_df = with_mask_df.mapInArrow(pack_partition, "block binary").withColumn(
        "number", F.spark_partition_id()
    )
    repartitioned_rdd = blocks_df.repartitionById(num_tasks, "number").rdd
    return repartitioned_rdd.map(
        lambda row: {**pickle.loads(row.block), "number": row.number}
    )


def _subsample_bitmask(learner: GBTClassifier, first_tree_index: int) -> Column:
    """Build a bitmask where bit i marks rows in the subsample of tree `first_tree_index + i`."""
    seed = learner.getSeed() + first_tree_index + 1
    fraction = learner.getSubsamplingRate()
    bits = range(min(TREES_PER_PACKING, learner.getMaxIter() - first_tree_index))
    return sum((F.rand(seed + bit) < fraction).cast("int") * (1 << bit) for bit in bits)


def _sample_feature_subsets(
    spark: SparkSession, num_features: int, learner: GBTClassifier, tree_index: int
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive node, using reservoir sampling."""
    subset_size = math.ceil(float(learner.getFeatureSubsetStrategy()) * num_features)
    seed_rng = spark._jvm.java.util.Random(learner.getSeed() + tree_index)
    rng = _create_rng(spark, 0)
    while True:
        rng.setSeed(seed_rng.nextLong())
        subset = list(range(subset_size))
        for feature in range(subset_size, num_features):
            if (replace_index := int(rng.nextDouble() * (feature + 1))) < subset_size:
                subset[replace_index] = feature
        yield subset


def _create_rng(spark: SparkSession, seed: int):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def _compute_bin_thresholds(
    rows: DataFrame,
    row_count: int,
    partitions: int,
    inputs: ModelInputs,
    learner: GBTClassifier,
) -> list[np.ndarray]:
    """Compute the bin edges for each feature."""
    spark = rows.sparkSession
    num_bins = min(learner.getMaxBins(), row_count)
    fraction = min(1.0, max(num_bins * num_bins, BIN_EDGE_SAMPLE_ROWS) / row_count)
    if fraction < 1:
        rows = _sample_rows(
            rows, partitions, fraction, _create_rng(spark, learner.getSeed()).nextInt()
        )
    flat_values = (
        rows.select(inputs.array()).toArrow().column(0).combine_chunks().flatten()
    )
    sample = flat_values.to_numpy().reshape(-1, len(inputs.names))
    return [
        _compute_bin_edges(values, fraction * row_count, num_bins)
        for values in sample.T
    ]


def _sample_rows(
    rows: DataFrame, partitions: int, fraction: float, seed: int
) -> DataFrame:
    """Sample a `fraction` of the rows by position, shuffling only the IDs to select them."""
    spark = rows.sparkSession
    ids_jdf = assign_positions_by_id(rows.select(PLAY_ID), partitions)._jdf
    # With the same seed, `DataFrame.sample` would select different rows than `GBTClassifier` does.
    sampled_jrdd = ids_jdf.javaRDD().sample(False, fraction, seed)
    sampled_ids_df = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_jrdd, ids_jdf.schema()), spark
    )
    id_counts_df = sampled_ids_df.groupBy(F.col(PLAY_ID).alias("_drawn")).agg(
        F.count("*").alias("_times")
    )
    # Safe to broadcast: the sample size does not grow with the data. For duplicate IDs, keep only
    # as many rows as were sampled.
    matched_df = rows.join(
        F.broadcast(id_counts_df), F.col(PLAY_ID).eqNullSafe(F.col("_drawn"))
    )
    row_number = F.row_number().over(Window.partitionBy(PLAY_ID).orderBy(PLAY_ID))
    return matched_df.withColumn("_number", row_number).filter("_number <= _times")


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that form equal-frequency bins, zero-padding up to `expected_size`."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 100 * _EPSILON * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = stride = expected_size / num_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += stride
    return np.array(edges)
