"""Near-duplicate detection using SimHash fingerprints (Charikar 2002).

Two documents match if their fingerprints differ in at most `max_distance` bits, and clusters are
the connected components of these matches. Fingerprints are deduplicated before the search, so a
group of identical documents costs no more than a single document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earshot.llm.corpus import (
    document_key,
    filter_and_deduplicate,
    make_text_udf,
    text_or_empty,
)
from earshot.llm.pigeonring import (
    FINGERPRINT_BITS,
    PigeonringScheme,
    find_spanning_edges,
)
from earshot.operators.components import connected_components
from earshot.operators.lookup import Lookup, attach
from earshot.storage.workspace import stage

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Words are split on
    ASCII whitespace, and only ASCII letters are lowercased. A text shorter than `shingle_words`
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
        num_shingles += batch.size
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its cluster.

    Texts are never truncated. Null and empty texts have fingerprint 0, which is matched like any
    other. `component_id` is null only if every id in the cluster is null. All rows are returned,
    including duplicates. Other columns are ignored, and empty input gives an empty result.
    """
    clustered = _cluster_near_duplicates(docs, shingle_words, max_distance)
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving the input columns."""
    clustered = _cluster_near_duplicates(docs, shingle_words, max_distance)
    return filter_and_deduplicate(
        docs, clustered.selectExpr("key", "key = keeper AS kept")
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    ring = PigeonringScheme(max_distance)
    fingerprint_udf = make_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    doc_fingerprints = stage(
        docs.select(
            document_key().alias("key"),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    fingerprint_groups = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_spanning_edges(fingerprint_groups.select("fingerprint"), ring)
    )

    # Most documents are singletons and their own canonical row, so leave them out of the lookup.
    duplicate_groups = stage(
        attach(
            fingerprint_groups.withColumnRenamed("fingerprint", "node"),
            components,
            spread_by=["node"],
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "node AS fingerprint", "claim", "coalesce(component, node) AS component"
        )
    )
    canonical_by_component = duplicate_groups.groupBy("component").agg(
        F.min("claim")["key"].alias("keeper")
    )
    canonical_keys = attach(
        duplicate_groups,
        Lookup.of(canonical_by_component, "component"),
        spread_by=["fingerprint"],
    )
    canonical_keys = Lookup.of(
        canonical_keys.select("fingerprint", "keeper"), "fingerprint"
    )
    with_canonical = attach(doc_fingerprints, canonical_keys, spread_by=["key"])
    return with_canonical.withColumn("keeper", F.coalesce("keeper", "key"))
