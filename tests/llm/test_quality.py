import zlib

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.quality import (
    FourierFeatures,
    KernelConfig,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from earshot.llm.settings import is_held_out, read_table, fit_quality_model_from_tables
from earshot.llm.text_statistics import build_char_class_table, statistics
from earshot.session import create_local_df
from tests.helpers import collect_by_key, pairwise_auc
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    sort_rows,
    make_prose,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately low-quality text: repeated words, or uppercase with excess punctuation."""
    words = make_prose(seed, 30 + seed % 200).split()
    return " ".join(words[:2] * 40) if seed % 2 else "!! ".join(words).upper()


TEXTS = {
    i: make_prose(i, 20 + 5 * i) if i % 3 else make_corrupted_text(i)
    for i in range(150)
}
LABELS = [(i, int(i % 3 > 0)) for i in TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_local_df(
        spark, [*LABELS, LABELS[0], (None, 1), (1, None), (999, 0)], LABEL_SCHEMA
    )
    return fit_quality_model(documents(spark, TEXTS.items()), labels)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(40, 5))
    features = FourierFeatures.draw(
        KernelConfig(features=20_000, bandwidth=2), np.ones(5)
    ).of(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_aggregated_normal_equations_match_ridge_solution(model):
    char_classes = build_char_class_table()
    inputs = model.features.of(
        np.array([statistics(text, char_classes) for text in TEXTS.values()])
    )
    centred_labels = np.array([label for _, label in LABELS]) - 2 / 3
    dual_coefs = np.linalg.solve(
        inputs @ inputs.T + KernelConfig().ridge * np.eye(len(inputs)), centred_labels
    )
    assert model.weights == pytest.approx(inputs.T @ dual_coefs, abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()


def test_handles_edge_case_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, make_prose(900)),
        (3, make_prose(901, 200_000)),
        *[(4, make_corrupted_text(902))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'mine' AS score"
    )
    scored_df = score_quality(docs, model)
    scores = dict(collect_sorted_tuples(scored_df, "doc_id", "score"))
    assert scored_df.count() == len(rows) and has_conflicting_columns_intact(scored_df)
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1] == scores[2]
    filtered_df = filter_by_quality(docs.filter("text != ''"), model)
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == sort_rows(
        [(None, "mine"), (3, "mine")]
    )
    assert filter_by_quality(docs.limit(0), model).isEmpty()


def test_handles_insufficient_labels(spark):
    docs = documents(spark, TEXTS.items())
    labels = create_local_df(spark, LABELS, LABEL_SCHEMA)
    assert fit_quality_model(docs, labels.limit(0)) is None
    assert fit_quality_model(docs.limit(0), labels) is None
    assert filter_by_quality(docs, None).count() == len(TEXTS)
    single_label_model = fit_quality_model(docs, labels, max_labels=1)
    assert set(
        collect_sorted_tuples(score_quality(docs, single_label_model), "score")
    ) == {(single_label_model.prior,)}


def test_predicts_held_out_labels(spark, sample_dir):
    results = queries.compute_quality_scores(spark, sample_dir)
    results = collect_by_key(results, "doc_id", "held_out", "score", "predicted")
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert predicted == (score >= 0.5)
    labels = [
        row
        for row in read_stored_rows(sample_dir, "labels", "doc_id", "quality")
        if results[row[0]][0]
    ]
    assert pairwise_auc((results[doc_id][1], label) for doc_id, label in labels) > 0.97
    assert np.mean([results[doc_id][2] == label for doc_id, label in labels]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels = read_table(spark, sample_dir, "labels")
    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    original_model, flipped_model = (
        fit_quality_model_from_tables(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert original_model.weights == pytest.approx(flipped_model.weights)
