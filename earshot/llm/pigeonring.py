"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is
a starting segment from which every chain of n consecutive segments differs in at most n * d / m
bits (Qin and Xiao 2018). This allows two pruning steps. First, these distance budgets permit only a
few mismatch patterns in a chain's leading segments, and each pattern defines a blocking key: the
segments that must be equal. Second, candidate pairs that share a key are checked on progressively
longer chains, and dropped as soon as a chain exceeds its budget.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.lookup import Lookup, attach
from earshot.operators.reshape import union_all
from earshot.storage.workspace import stage

FINGERPRINT_BITS = 64
# Expected sample count for a bucket at the size limit. Buckets with more samples are oversized.
_SAMPLE_SIZE = 32


class PigeonringScheme:
    """Chain masks and blocking keys for a given `max_distance`.

    Keys are built from the first `key_segments` segments of each chain. A distance of three gives
    eight segments and 24 keys of 32 bits. Longer keys replicate each fingerprint more times, but
    produce fewer candidate pairs.
    """

    def __init__(self, max_distance: int, key_segments: int = 5):
        if not 0 <= max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
            )
        self.max_distance = max_distance
        ring_size = min(FINGERPRINT_BITS, 2 * (max_distance + 1))
        self.budgets = [
            length * max_distance // ring_size for length in range(1, ring_size + 1)
        ]
        segments = [
            (1 << FINGERPRINT_BITS * (i + 1) // ring_size)
            - (1 << FINGERPRINT_BITS * i // ring_size)
            for i in range(ring_size)
        ]
        rotations = [segments[start:] + segments[:start] for start in range(ring_size)]
        # chains[n - 1][start] is the bitmask of the n segments beginning at `start`.
        self.chains = np.array(
            [list(accumulate(rotation)) for rotation in rotations], np.uint64
        ).T

        prefix = range(min(key_segments, ring_size))
        mismatch_patterns = [
            mismatches
            for mismatches in combinations(prefix, self.budgets[prefix[-1]])
            if all(
                rank < self.budgets[position]
                for rank, position in enumerate(mismatches)
            )
        ]
        self.keys = [
            (
                start,
                sum(
                    rotation[position]
                    for position in prefix
                    if position not in mismatches
                ),
            )
            for start, rotation in enumerate(rotations)
            for mismatches in mismatch_patterns
        ]

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the XOR differences whose chains are all within budget.

        The last chain covers the whole ring, so it doubles as the full Hamming distance check.
        """
        candidates = np.arange(len(differences))
        for chain, budget in zip(self.chains, self.budgets):
            candidates = candidates[
                np.bitwise_count(differences[candidates] & chain[starts[candidates]])
                <= budget
            ]
        return candidates


def find_spanning_edges(
    fingerprints: DataFrame, ring: PigeonringScheme, max_bucket_rows: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all matching pairs.

    The input must have a `fingerprint` column of distinct values. Each bucket emits fewer edges
    than it has rows. Buckets larger than roughly `max_bucket_rows` are split, without losing any
    pair, so that no task has to compare a large group.
    """
    fingerprint = F.col("fingerprint")
    blocking_keys = F.array(
        *[F.struct(F.lit(start), _as_bigint(mask)) for start, mask in ring.keys]
    )
    entries = fingerprints.select(
        fingerprint, F.inline(blocking_keys).alias("start", "mask")
    ).select(
        F.xxhash64("start", "mask", fingerprint.bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        "start",
        fingerprint,
    )
    return (
        union_all(_split_large_buckets(entries, ring.max_distance, max_bucket_rows))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_iter_bucket_edges, ring), "a bigint, b bigint")
    )


def _as_bigint(bits: int) -> Column:
    return F.lit(bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast(
        "bigint"
    )


def _split_large_buckets(
    entries: DataFrame, max_distance: int, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Split oversized buckets by dividing their varying bits into `max_distance + 1` parts.

    A matching pair agrees on at least one part, so each part's value defines a smaller bucket. This
    holds for any choice of parts, so the sample used to choose them does not affect the result.
    """
    stride = max(1, max_bucket_rows // _SAMPLE_SIZE)
    num_parts = max_distance + 1
    varying_bits_sql = f"filter(sequence(0, {FINGERPRINT_BITS - 1}), place -> bit_get(varying, place) = 1)"
    masks_sql = f"""transform(sequence(0, {num_parts - 1}), part -> aggregate(
        filter({varying_bits_sql}, (place, rank) -> rank % {num_parts} = part),
        0L, (mask, place) -> mask | shiftleft(1L, place)))"""
    for level in count():
        oversized_buckets = Lookup.of(
            entries.filter(F.xxhash64(F.lit(level), "fingerprint") % stride == 0)
            .groupBy("bucket")
            .agg(
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
                F.count("*").alias("sampled"),
            )
            .filter(
                (F.col("sampled") * stride > max_bucket_rows)
                & (F.bit_count("varying") >= num_parts)
            )
            .selectExpr("bucket", f"{masks_sql} AS masks"),
            "bucket",
        )
        if not oversized_buckets.size:
            yield entries
            return
        with_masks = attach(entries, oversized_buckets, spread_by=["fingerprint"])
        yield with_masks.filter(F.isnull("masks")).drop("masks")
        entries = stage(
            with_masks.withColumn("mask", F.explode("masks")).selectExpr(
                "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
                "start",
                "fingerprint",
            )
        )


def _iter_bucket_edges(
    ring: PigeonringScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by bucket, buffering the last bucket as it may span batches."""
    entries = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in ("bucket", "start", "fingerprint")
        ]
        entries = np.hstack([entries, columns])
        last_bucket_start = np.searchsorted(entries[0], entries[0, -1])
        yield _build_spanning_forest(ring, *entries[:, :last_bucket_start])
        entries = entries[:, last_bucket_start:]
    yield _build_spanning_forest(ring, *entries)


def _build_spanning_forest(
    ring: PigeonringScheme,
    buckets: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Link each entry to the first entry of its connected component in the bucket (union-find)."""
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(bits))
    active = np.arange(len(bits))
    for offset in count(1):
        active = active[active + offset < len(bits)]
        active = active[buckets[active] == buckets[active + offset]]
        if not active.size:
            break
        unmerged = active[roots[active] != roots[active + offset]]
        matches = unmerged[
            ring.viable(bits[unmerged] ^ bits[unmerged + offset], starts[unmerged])
        ]
        while matches.size:
            pair_roots = roots[matches], roots[matches + offset]
            np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
            matches = matches[roots[matches] != roots[matches + offset]]
    has_parent = roots != np.arange(len(bits))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )
