import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from earshot.llm import queries
from earshot.llm.pigeonring import PigeonringScheme, find_spanning_edges
from earshot.llm.simhash import drop_near_duplicates, find_near_duplicates, fingerprint
from earshot.session import create_local_df
from tests.helpers import collect_by_key
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    sort_rows,
    make_prose,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    distances = {
        (a, b): ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        for a, b in pairs
    }
    return [pair for pair, distance in distances.items() if distance <= max_distance]


def reference_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "Two WORDS",
        "É\u00a0b\x1cc d\ve\ff",
        "a b c d",
        "ab " * 70_000 + "c d",
    ],
    ids=lambda text: ascii(text[:12]),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_pairs_within_max_distance_share_a_key_and_pass_chain_filter(max_distance):
    scheme = PigeonringScheme(max_distance)
    bit_positions = [
        bits for n in range(max_distance + 1) for bits in combinations(range(64), n)
    ]
    xor_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    is_candidate = np.zeros(len(xor_diffs), bool)
    for start, mask in scheme.keys:
        (collisions,) = np.nonzero(xor_diffs & np.uint64(mask) == 0)
        is_candidate[
            collisions[
                scheme.viable(xor_diffs[collisions], np.full(len(collisions), start))
            ]
        ] = True
    assert is_candidate.all()


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 1024), (3, 1024), (3, 40), (5, 1024)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, max_distance, bucket_rows
):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(100)}
    clusters = [(0, 64, 100), (2**64 - 1, 16, 400), (rng.getrandbits(64), 30, 300)]
    for centre, num_varying_bits, size in clusters:
        bits = rng.sample(range(64), num_varying_bits)
        for _ in range(size):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
            )
    fingerprints = {
        value: value
        for value in np.array(list(values), np.uint64).view(np.int64).tolist()
    }
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_sorted_tuples(
        find_spanning_edges(
            fingerprints_df, PigeonringScheme(max_distance), bucket_rows
        ).distinct()
    )
    expected = reference_component_labels(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert reference_component_labels(fingerprints, edges) == expected


def test_handles_edge_case_documents(either_way):
    long_text = make_prose(1, 100_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " "),
        (9, long_text),
        (8, long_text + " One more."),
        (None, long_text),
    ]
    rows += [
        (None, make_prose(2)),
        (7, make_prose(3)),
        (7, make_prose(3)),
        (7, make_prose(4)),
    ]
    rows += [(i, make_prose(5)) for i in range(10, 40)]
    docs = with_conflicting_columns(documents(either_way, rows))
    expected = [
        (5, 4),
        (4, 4),
        (6, 4),
        (9, 8),
        (8, 8),
        (None, 8),
        (None, None),
        *[(7, 7)] * 3,
    ]
    expected += [(i, 10) for i in range(10, 40)]
    assert collect_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id"
    ) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        zip([4, 8, None, 7, 7, 10])
    )
    assert deduplicated_df.columns == docs.columns and has_conflicting_columns_intact(
        deduplicated_df
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates_in_stored_documents_match_brute_force(spark, sample_dir):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    component_ids = reference_component_labels(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    actual = collect_by_key(
        queries.detect_near_duplicates(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }
