from collections import Counter

import pytest

import corpus_pipeline
from earshot.llm.edit_matching import normalised
from earshot.storage.workspace import stage
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, sample_dir):
    result = corpus_pipeline.run(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    rows = result.collect()
    texts = {row.doc_id: row.text for row in rows}
    assert texts.items() <= set(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )

    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    retained_counts = Counter(quality for doc_id, quality in labels if doc_id in texts)
    assert retained_counts[0] <= 1 and retained_counts[1] > 0.75 * sum(
        quality for _, quality in labels
    )
    assert len(set(texts.values())) == len(texts)
    corpus = "\n".join(map(normalised, texts.values()))
    benchmark_items = read_stored_rows(sample_dir, "benchmark", "text")
    assert not any(normalised(item) in corpus for (item,) in benchmark_items)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(rows)))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_documents_and_empty_input(spark, sample_dir, name):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    good_texts = [texts[doc_id] for doc_id, quality in labels if quality]
    rows = [
        (None, None, None),
        (1, "", "a"),
        (None, good_texts[0], "a"),
        (2, "\n".join(good_texts), None),
    ]
    rows += [
        (3, good_texts[1], "b"),
        (3, good_texts[1], "b"),
        (3, good_texts[2], "b"),
        (4, good_texts[3], None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    result = stage(STAGES[name](spark, docs, sample_dir))
    assert result.columns == docs.columns + ["shard", "slot"] * (name == "sharding")
    assert has_conflicting_columns_intact(result)
    assert set(collect_sorted_tuples(result, "doc_id", "text", "source")) <= set(rows)
    assert stage(STAGES[name](spark, docs.limit(0), sample_dir)).isEmpty()


def test_all_stages_tolerate_invalid_utf8(spark, sample_dir):
    docs = documents(spark, [(1, "cut off")]).selectExpr(
        "doc_id", "concat(text, string(X'E282')) AS text", "source"
    )
    for stage_fn in STAGES.values():
        assert set(
            collect_sorted_tuples(stage_fn(spark, docs, sample_dir), "doc_id")
        ) <= {(1,)}
