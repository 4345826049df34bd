from collections import Counter

import numpy as np
import pytest

from blendrank.llm import quality_classifier
from blendrank.llm.pu_learning import estimate_prior, fit_non_negative_pu
from blendrank.llm.quality_classifier import (
    extract_features,
    drop_low_quality,
    fit_quality_model,
    score_documents,
)
from blendrank.llm.queries import quality_scores, read_table
from blendrank.llm.task_sums import sum_in_tasks
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    append_extra_columns,
    words,
)

HIGH_QUALITY_DOCS = [
    (number, generate_text(number, 20 + number % 200)) for number in range(700)
]

# Synthetic low-quality text: all caps, navigation menus and repeated words.
TEXT_CORRUPTIONS = (
    lambda tokens: "!! ".join(tokens).upper(),
    " | ".join,
    lambda tokens: " ".join(sorted(tokens[:3] * 30)),
)
LOW_QUALITY_DOCS = [
    (number, TEXT_CORRUPTIONS[number % 3](words(number, 20 + number % 200)))
    for number in range(700, 1_000)
]


def test_prior_is_estimated_from_positive_only_score_bins():
    assert estimate_prior(
        np.array([500, 500, 0]), np.array([3_000, 3_000, 4_000])
    ) == pytest.approx(0.6)


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(1)
    positives = rng.normal(size=(30, 100))
    unlabelled = rng.normal(size=(60, 100))
    weights = fit_non_negative_pu(positives, unlabelled, prior=0.5)
    scores = [
        1 / (1 + np.exp(-features @ weights[:-1] - weights[-1]))
        for features in (positives, unlabelled)
    ]
    # With this many features the model could overfit the samples, which would push the unbiased estimate towards -0.5.
    assert scores[1].mean() - 0.5 * scores[0].mean() > -0.05


def test_bounded_sample_estimates_prior_and_detects_low_quality_documents(spark):
    corpus_df = extract_features(
        make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    )
    model = fit_quality_model(
        extract_features(make_documents_df(spark, HIGH_QUALITY_DOCS[::2])),
        corpus_df,
        max_examples=300,
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)
    scores = corpus_df.select("key.doc_id", model.score()).collect()
    assert sum((score >= 0.3) != (doc_id < 700) for doc_id, score in scores) <= 10


def test_risk_includes_all_unlabelled_rows(spark, monkeypatch):
    row_counts = set()

    def spy_sum_in_tasks(*args):
        sums = sum_in_tasks(*args)
        row_counts.add(sums[0])
        return sums

    monkeypatch.setattr(quality_classifier, "sum_in_tasks", spy_sum_in_tasks)
    corpus_df = extract_features(
        make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    )
    fit_quality_model(corpus_df.filter("key.doc_id < 100"), corpus_df, max_examples=20)
    assert row_counts == {1_000}


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        *HIGH_QUALITY_DOCS,
        *LOW_QUALITY_DOCS,
        (5_000, HIGH_QUALITY_DOCS[0][1]),
        (5_001, generate_text(1, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    trusted_df = make_documents_df(
        spark,
        [
            *HIGH_QUALITY_DOCS[::3],
            HIGH_QUALITY_DOCS[0],
            (None, None),
            (9002, None),
            (77_777, None),
        ],
    )
    scored = score_documents(make_documents_df(spark, rows), trusted_df).collect()
    scores_by_id = {row.doc_id: row.score for row in scored}
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (
        scores_by_id[5_000] == scores_by_id[0]
        and scores_by_id[5_001] > 0.3
        and scores_by_id[9001] == scores_by_id[9002] == scores_by_id[9003] == 0
    )


def test_empty_trusted_set_drops_only_texts_without_words(spark, text_shuffles):
    empty_df = make_documents_df(spark, [])
    filtered_df = drop_low_quality(make_documents_df(spark, EDGE_CASE_ROWS), empty_df)
    assert text_shuffles(filtered_df) == 0
    assert_rows_equal(filtered_df, append_extra_columns(EDGE_CASE_ROWS[3:]))
    assert score_documents(empty_df, empty_df).collect() == []


def test_held_out_labels_are_predicted(spark, medium_dir):
    held_out_df = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("quality", "predicted").collect())
    )
    assert (
        confusion_matrix[1, 1] >= 30 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    )
