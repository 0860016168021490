import math
import random
import re
from collections import Counter, defaultdict

import pytest

from earshot.llm import queries
from earshot.llm.mixing import WORD_PATTERN, MixConfig, mix_documents, plan_mix
from earshot.llm.settings import assign_source_weights
from earshot.session import create_local_df
from tests.helpers import collect_by_key
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def make_weights_df(spark, weights: dict):
    return create_local_df(spark, weights.items(), "source string, weight double")


def compute_reference_targets(sizes: dict, weights: dict, config: MixConfig) -> dict:
    """Allocate the budget by weight, repeatedly capping targets and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    uncapped_sources = {s for s in sizes if weights.get(s)}
    excess = config.budget * sum(sizes.values())
    while uncapped_sources and excess > 1e-9:
        per_weight = excess / sum(weights[source] for source in uncapped_sources)
        excess = 0
        for source in list(uncapped_sources):
            targets[source] += per_weight * weights[source]
            if targets[source] > (cap := config.max_copies * sizes[source]):
                excess += targets[source] - cap
                targets[source] = cap
                uncapped_sources.remove(source)
    return targets


@pytest.mark.parametrize(
    "recipe", [MixConfig(1.5, 2), MixConfig(0.2, 1), MixConfig(9, 3)], ids=str
)
def test_sampling_rates_are_exponentially_tilted_to_meet_targets(either_way, recipe):
    rng = random.Random(0)
    weights = {"big": 1, "small": 6, "even": 2.5, None: 3, "unwanted": 0}
    sources = (
        ["big"] * 10 + ["even"] * 4 + [None] * 3 + ["small", "unwanted", "unlisted"]
    )
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.3)), rng.choice(sources))
        for i in range(600)
    ]
    plan_df = plan_mix(
        documents(either_way, rows), make_weights_df(either_way, weights), recipe
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sum(sizes.values()) == sum(len(text) // 2 for _, text, _ in rows)

    for source, target in compute_reference_targets(sizes, weights, recipe).items():
        source_rows = rows_by_source[source]
        ((source_size, actual_target),) = {
            (row.source_size, row.target) for row in source_rows
        }
        assert (source_size, actual_target) == (sizes[source], pytest.approx(target))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert all(
            abs(r.copies - r.rate) < 1 and r.copies <= recipe.max_copies
            for r in source_rows
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        tilts = [
            math.log(r.rate) / r.size
            for r in source_rows
            if 1e-200 < r.rate < recipe.max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_contains_planned_copies_of_edge_case_documents(spark):
    rows = [(i, "a\tb\vc\u00a0d " * (i % 7 + 1), "ab"[i % 2]) for i in range(60)]
    rows += [
        (60, None, "a"),
        (61, "", "mute"),
        (None, "no id", None),
        (62, "w " * 300_000, "c"),
    ]
    rows += [(63, "said twice", "b")] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    config = MixConfig(1.5)
    weights_df = assign_source_weights(docs_df)
    assert dict(weights_df.collect()) == {"a": 3, "b": 1, "c": 2, "mute": 3, None: 1}

    plan_rows = plan_mix(docs_df, weights_df, config).collect()
    sizes = {row.doc_id: row.size for row in plan_rows}
    assert len(plan_rows) == len(rows) and [sizes[i] for i in (0, 60, 61, 62)] == [
        3,
        0,
        0,
        300_000,
    ]
    mixed_df = mix_documents(docs_df.repartition(7), weights_df, config)
    planned_copies = Counter(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        Counter(collect_sorted_tuples(mixed_df, "doc_id")) == planned_copies
        and (60,) not in planned_copies
    )
    assert mixed_df.columns == docs_df.columns and has_conflicting_columns_intact(
        mixed_df
    )
    assert mix_documents(docs_df.limit(0), weights_df, config).isEmpty()


def test_excludes_sources_with_invalid_weights(spark):
    weights = {
        "fine": 1.0,
        "nan": math.nan,
        "endless": math.inf,
        "negative": -1.0,
        "null": None,
    }
    rows = [(i, "two words", source) for i, source in enumerate([*weights] * 10)]
    mixed_df = mix_documents(
        documents(spark, rows), make_weights_df(spark, weights), MixConfig(0.1)
    )
    assert collect_sorted_tuples(mixed_df, "source") == [("fine",)] * 5


def test_seed_determines_sample_among_equal_size_documents(spark):
    docs_df = documents(spark, [(i, "two words") for i in range(100)])
    mixed_dfs = [
        mix_documents(
            docs_df, make_weights_df(spark, {"web": 1}), MixConfig(0.3, seed=seed)
        )
        for seed in (1, 2)
    ]
    first_ids, second_ids = (
        collect_sorted_tuples(mixed_df, "doc_id") for mixed_df in mixed_dfs
    )
    assert len(first_ids) == len(second_ids) == 30 and first_ids != second_ids


def test_source_sizes_approximate_targets_on_sample_data(spark, sample_dir):
    mix_by_doc = collect_by_key(
        queries.compute_source_mix(spark, sample_dir),
        "doc_id",
        "size",
        "target",
        "taken",
    )
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for doc_id, text, source in read_stored_rows(
        sample_dir, "documents", "doc_id", "text", "source"
    ):
        size, targets[source], sampled_size = mix_by_doc[doc_id]
        assert size == len(re.findall(WORD_PATTERN, text)) and sampled_size in (
            0,
            size,
            2 * size,
        )
        sizes[source] += size
        sampled_sizes[source] += sampled_size
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    assert targets == pytest.approx(
        compute_reference_targets(sizes, weights, MixConfig(1.5, 2))
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
