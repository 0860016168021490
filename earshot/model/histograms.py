"""Task-level steps of a packed fit: feature binning, node histograms and split finding.

A block stores one partition's rows as arrays, with one byte per scalar feature. Histograms hold
the count, sum and sum of squares of the residuals per bin. A tree is represented by its splits
(`Tests`), which map each internal node to its feature index, the last bin that goes left, and its
left child ID. The right child has the next ID.
"""

import math
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

Block = dict[str, np.ndarray | int]
Tests = Mapping[int, tuple[int, int, int]]
# Number of bins for each feature in the histogram, keyed by feature index.
BinCounts = Mapping[int, int]

# A joint histogram with this many bins still fits in the CPU's fastest cache.
JOINT_BINS = 4096


def bin_rows(batch: pa.RecordBatch, thresholds: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Replace `scalars` with a binary `bins` column, using one `thresholds` array per feature."""
    scalars = batch["scalars"].flatten().to_numpy().reshape(len(batch), len(thresholds))
    if not (
        np.isin(np.array(batch["target"]), (0, 1)).all() and np.isfinite(scalars).all()
    ):
        raise ValueError("a fit needs targets of 0 or 1, and finite inputs")
    bins = np.empty(scalars.shape, _bin_dtype(thresholds))
    for feature_index, values in enumerate(scalars.T):
        bins[:, feature_index] = np.searchsorted(thresholds[feature_index], values)
    offsets = (
        np.arange(len(batch) + 1, dtype=np.int32) * len(thresholds) * bins.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(bins.tobytes())]
    column = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
    return batch.drop_columns("scalars").append_column("bins", column)


def pack_block(
    batches: Iterable[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    feature_indices: list[int],
) -> Block | None:
    """Pack `target`, `draws`, `system` and the `bins` at `feature_indices` into one block."""
    parts = []
    for batch in batches:
        target, draws, system = (
            np.array(batch[name]) for name in ("target", "draws", "system")
        )
        flat_bins = np.frombuffer(
            b"".join(np.array(batch["bins"])), _bin_dtype(thresholds)
        )
        bins = flat_bins.reshape(len(batch), len(thresholds)).T.take(
            feature_indices, axis=0
        )
        parts.append(((2 * target - 1).astype(np.int8), draws, system, bins))
    if not parts:
        return None
    sign, draws, system, bins = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*parts)
    )
    margin = np.zeros(len(sign))
    return {
        "sign": sign,
        "draws": draws,
        "system": system,
        "bins": bins,
        "margin": margin,
    }


def add_trees(block: Block, trees: Sequence[tuple[Tests, Sequence[float]]]) -> Block:
    """Add each tree's leaf outputs, indexed by node ID, to the row margins."""
    margin = block["margin"].copy()
    for splits, outputs in trees:
        for node, rows in _partition_rows_by_leaf(
            block, splits, np.arange(len(margin))
        ):
            margin[rows] += outputs[node]
    return {**block, "margin": margin}


def compute_node_histograms(
    block: Block,
    draw: int,
    is_first_tree: bool,
    splits: Tests,
    nodes: Container[int],
    bin_counts: BinCounts,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a histogram for each of `nodes`, over the rows whose subsample bit `draw` is set.

    The first tree is fitted to the labels, and later ones to the logistic loss's negative gradient.
    """
    sampled_rows = np.flatnonzero(block["draws"] & (1 << draw) != 0)
    for node, rows in _partition_rows_by_leaf(block, splits, sampled_rows):
        if node not in nodes:
            continue
        residuals = block["sign"].take(rows).astype(float)
        if not is_first_tree:
            residuals = (
                4 * residuals / (1 + np.exp(2 * residuals * block["margin"].take(rows)))
            )
        yield node, np.concatenate(
            list(_compute_feature_histograms(block, rows, residuals, bin_counts)),
            axis=1,
        )


def sum_histograms(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum partial histograms in index order, so rounding does not depend on arrival order."""
    return reduce(np.add, (part for _, part in sorted(parts, key=lambda part: part[0])))


def subtract_histogram(parent: np.ndarray, sibling: np.ndarray) -> np.ndarray:
    """Derive a node's histogram without scanning its rows. Empty bins are exactly zero."""
    return np.where(parent[0] > sibling[0], parent - sibling, 0)


def find_best_split(
    histogram: np.ndarray,
    bin_counts: BinCounts,
    feature_indices: Iterable[int],
    node_stats: np.ndarray | None,
    min_rows: int,
) -> tuple[np.ndarray, tuple | None]:
    """Return `node_stats` and the best split as (gain, feature, bin, left stats, right stats).

    Only the features in `feature_indices` are considered. Ties go to the first split.
    """
    by_feature = dict(
        zip(
            bin_counts,
            np.split(histogram, np.cumsum(list(bin_counts.values())), axis=1),
        )
    )
    if node_stats is None:
        node_stats = next(iter(by_feature.values())).sum(axis=1)
    best_split, best_gain = None, 0.0
    for feature_index in filter(by_feature.__contains__, feature_indices):
        cumulative = by_feature[feature_index].cumsum(axis=1)
        left, right = cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
        valid_bins = np.flatnonzero(np.minimum(left[0], right[0]) >= min_rows)
        if len(valid_bins):
            left, right = left[:, valid_bins], right[:, valid_bins]
            weighted_variances = [
                side[0] / node_stats[0] * variance(side) for side in (left, right)
            ]
            gains = variance(node_stats) - weighted_variances[0] - weighted_variances[1]
            if gains[best_index := gains.argmax()] > best_gain:
                best_gain = float(gains[best_index])
                best_split = (
                    best_gain,
                    feature_index,
                    int(valid_bins[best_index]),
                    left[:, best_index],
                    right[:, best_index],
                )
    return node_stats, best_split


def variance(stats: np.ndarray) -> np.ndarray:
    count, total, sum_squares = stats
    return (sum_squares - total * total / count) / count


def _bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds), default=0))


def _compute_feature_histograms(
    block: Block, rows: np.ndarray, residuals: np.ndarray, bin_counts: BinCounts
) -> Iterator[np.ndarray]:
    """Yield one histogram per feature. Large nodes use joint histograms to need fewer passes."""
    weights = None, residuals, residuals * residuals
    for group in _group_features(
        bin_counts, JOINT_BINS if len(rows) > JOINT_BINS else 0
    ):
        num_joint_bins = math.prod(group.values())
        joint_indices = np.zeros(len(rows), np.min_scalar_type(num_joint_bins))
        for feature_index, num_bins in group.items():
            joint_indices *= num_bins
            joint_indices += _get_bin_indices(block, feature_index, rows)
        joint_indices = joint_indices.astype(np.intp)
        joint_histogram = np.array(
            [np.bincount(joint_indices, weight, num_joint_bins) for weight in weights],
            float,
        )
        for num_bins in list(group.values())[:-1]:
            cube = joint_histogram.reshape(len(weights), num_bins, -1)
            yield cube.sum(axis=2)
            joint_histogram = cube.sum(axis=1)
        yield joint_histogram


def _group_features(bin_counts: BinCounts, max_joint_bins: int) -> Iterator[BinCounts]:
    """Group consecutive features up to `max_joint_bins`. A larger feature gets its own group."""
    group = {}
    for feature_index, num_bins in bin_counts.items():
        if group and math.prod(group.values()) * num_bins > max_joint_bins:
            yield group
            group = {}
        group[feature_index] = num_bins
    yield group


def _get_bin_indices(block: Block, feature_index: int, rows: np.ndarray) -> np.ndarray:
    if feature_index < len(block["bins"]):
        return block["bins"][feature_index].take(rows)
    return block["system"].take(rows) == feature_index - len(block["bins"])


def _partition_rows_by_leaf(
    block: Block, splits: Tests, rows: np.ndarray, node: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    if node not in splits:
        yield node, rows
        return
    feature_index, last_bin, left_child = splits[node]
    goes_left = _get_bin_indices(block, feature_index, rows) <= last_bin
    yield from _partition_rows_by_leaf(
        block, splits, rows.compress(goes_left), left_child
    )
    yield from _partition_rows_by_leaf(
        block, splits, rows.compress(~goes_left), left_child + 1
    )
