"""Test toxicity scoring. All abusive texts are synthetic test data."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from blendrank.llm.label_model import LabelModel
from blendrank.llm.queries import toxicity_scores
from blendrank.llm.sparse_logistic import fit_logistic
from blendrank.llm.terms import Words
from blendrank.llm.toxicity import fit_toxicity_model, score_toxicity
from blendrank.llm.toxicity_store import load_model, save_model
from blendrank.llm.toxicity_voters import VOTERS, VoterEnsemble, Voter
from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    words,
)

INSULTS = (
    "Idiot!",
    "What a loser.",
    "Shut up.",
    "You are such a fool.",
    "Vile.",
    "Scum.",
    "Go die.",
    "Connard.",
)
CLEAN_DOCS = [
    (number, generate_text(number, 20 + number % 100)) for number in range(600)
]


def generate_toxic_docs(
    phrases, first_id: int = 1_000, count: int = 150
) -> list[tuple]:
    rng = random.Random(first_id)
    ids = range(first_id, first_id + count)
    return [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {' '.join(rng.sample(phrases, rng.randint(2, 4)))}",
        )
        for doc_id in ids
    ]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int64())


def simulate_votes(n_correlated: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the true labels and votes for 60,000 simulated texts, and each voter's polarity.

    The first voter has low accuracy, and ``n_correlated`` extra voters are noisy copies of it.
    """
    rng = np.random.default_rng(4)
    labels = (rng.random(60_000) < 0.2).astype(int)
    vote_rates = np.array(
        [[0.2, 0.02, 0.05, 0.01, 0.1, 0.5], [0.4, 0.6, 0.7, 0.4, 0.8, 0.1]]
    )
    votes = rng.random((len(labels), 6)) < vote_rates[labels]
    correlated_votes = [
        votes[:, 0] ^ (rng.random(len(labels)) < 0.01) for _ in range(n_correlated)
    ]
    return (
        labels,
        np.column_stack([votes, *correlated_votes]),
        np.array([1, 1, 1, 1, 1, 0] + [1] * n_correlated),
    )


@pytest.mark.parametrize("n_echoes", [0, 3])
def test_label_model_recovers_accuracies_and_correlations_without_labels(n_echoes):
    labels, votes, polarities = simulate_votes(n_echoes)
    vote_masks = votes @ (1 << np.arange(len(polarities)))
    unique_masks, counts = np.unique(vote_masks, return_counts=True)
    model = LabelModel.fit(
        unique_masks, counts, np.zeros((2, len(unique_masks))), polarities
    )
    true_accuracies = [
        (labels[voted] == polarity).mean()
        for voted, polarity in zip(votes.T, polarities)
    ]
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.parents.tolist() == [-1] * 6 + [0] * n_echoes
    assert np.abs(model.correlations[0, 1:6]).max() < 0.03 and all(
        model.correlations[0, 6:] > 0.9
    )
    majority_vote = votes @ (2 * polarities - 1) > 0
    assert ((model.posterior(vote_masks) > 0.5) == labels).mean() > max(
        0.94, (majority_vote == labels).mean()
    )


@settings(deadline=None)
@given(st.lists(st.text("abÉ東1 _-", max_size=40), max_size=6))
def test_words_and_stems_map_one_to_one_to_terms(texts):
    expected_words = [
        (doc_index, word)
        for doc_index, text in enumerate(texts)
        for word in re.findall(r"[^\W_]+", text.lower())
    ]
    expected_terms = [
        term
        for _, word in expected_words
        for term in (f"{word}.", *(word[:n] * (len(word) >= n) for n in range(4, 9)))
    ]
    tokenized = Words.of(texts)
    assert tokenized.owners.tolist() == [doc_index for doc_index, _ in expected_words]
    assert (
        len(set(zip(expected_terms, tokenized.terms.ravel(), strict=True)))
        == len(set(expected_terms))
        == len(set(tokenized.terms.ravel()))
    )


def test_long_text_is_tokenized_without_splitting_words():
    tokenized = Words.of(["one", "abcdef " * 100_000])
    assert len(tokenized.terms) == 100_001 and tokenized.distinct().owners.tolist() == [
        0,
        1,
    ]


def test_voters_match_whole_words_and_patterns_case_insensitively():
    cases = {
        "STUPID, and 'vile'": {"stupidity", "disgust", "several"},
        "A scumble of dumbbells.": set(),
        "CRÉTIN": {"french"},
        "I will hurt you": {"threat"},
        "You're a total joke. Sh*t.": {"name_calling", "disguised", "several"},
        "Thanks, Roe et al.": {"courtesy", "formal"},
        "": set(),
    }
    ensemble = VoterEnsemble(VOTERS)
    vote_masks = ensemble.ballots(Words.of(list(cases), ensemble.patterns))
    matched_voters = [
        {name for bit, name in enumerate(ensemble.names) if mask >> bit & 1}
        for mask in vote_masks
    ]
    assert matched_voters == list(cases.values())


def test_logistic_regression_matches_newton_reference(spark):
    rng = np.random.default_rng(2)
    features = np.column_stack([rng.random((300, 8)) < 0.3, np.ones(300)])
    n_texts = rng.integers(1, 5, 300)
    n_positive = n_texts / (
        1 + np.exp(-features @ rng.normal(size=9) + rng.normal(size=300))
    )
    expected_weights = np.zeros(9)
    for _ in range(20):
        scores = 1 / (1 + np.exp(-features @ expected_weights))
        hessian = features.T * (n_texts * scores * (1 - scores)) @ features + np.eye(9)
        expected_weights -= np.linalg.solve(
            hessian, features.T @ (n_texts * scores - n_positive) + expected_weights
        )
    rows = [
        (np.flatnonzero(row[:-1]).tolist(), int(n), positives)
        for row, n, positives in zip(features, n_texts, n_positive)
    ]
    examples_df = make_df(
        spark, rows, "features ARRAY<INT>, n_texts BIGINT, n_marked DOUBLE"
    ).coalesce(3)
    assert fit_logistic(
        examples_df, np.zeros(9), penalty=1.0, max_passes=25
    ) == pytest.approx(expected_weights, abs=0.15)


def test_model_learns_unlisted_toxic_word_without_labels(spark):
    rows = [
        (doc_id, text + " Zorblat!" * (doc_id % 3 == 0))
        for doc_id, text in generate_toxic_docs(INSULTS)
    ]
    model = fit_toxicity_model(make_documents_df(spark, CLEAN_DOCS + rows))
    eval_df = make_documents_df(
        spark, [(0, "Idiot, shut up."), (1, "Zorblat."), (2, "Teapot.")]
    ).orderBy("doc_id")
    listed_score, unlisted_score, neutral_score = (
        row[0] for row in eval_df.select(model.score()).collect()
    )
    assert (
        listed_score > 0.9
        and unlisted_score > 3 * neutral_score
        and neutral_score < 0.05
    )
    assert model.accuracies()["stupidity"] > 0.9


def test_model_learns_new_stems_and_avoids_false_positives_with_labels(spark):
    toxic_docs = generate_toxic_docs(
        [stem + suffix for stem in ("Grubl", "Snerk") for suffix in words(0, 400)]
    )
    duplicates = [(1_500 + i, toxic_docs[1][1]) for i in range(60)]
    benign_docs = [
        (2_000 + i, f"{generate_text(2_000 + i, 40)} Take out the trash.")
        for i in range(100)
    ]
    long_docs = [
        (3_000, generate_text(7, 100_000)),
        (3_001, f"{generate_text(8, 100_000)} Grublet! Snerky snerks."),
    ]
    unlabelled = [(4_000, toxic_docs[0][1]), (4_001, generate_text(1_001, 30))]
    rows = [
        *CLEAN_DOCS,
        *toxic_docs,
        *duplicates,
        *benign_docs,
        *long_docs,
        *unlabelled,
        *EDGE_CASE_ROWS,
    ]
    labels = [
        (doc_id, int(1_000 <= doc_id < 2_000))
        for doc_id, _ in (CLEAN_DOCS + toxic_docs + duplicates + benign_docs)[::2]
    ]
    edge_case_labels = [(None, 1), (1, None), (77_777, 1), labels[0], (1_000, 0)]
    scored = score_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels + edge_case_labels)
    ).collect()
    scores_by_id = {row.doc_id: row.score for row in scored}
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == {
        *dict(toxic_docs + duplicates),
        3_001,
        4_000,
    }
    assert (
        scores_by_id[4_000] == scores_by_id[1_000]
        and scores_by_id[9001] == scores_by_id[9002] == scores_by_id[9003] < 0.1
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    rows = [*CLEAN_DOCS, *generate_toxic_docs([*INSULTS, "Grublet!"]), *EDGE_CASE_ROWS]
    path = str(tmp_path / "model")
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 1_000)) for doc_id in range(0, 1_150, 2)]
    )
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        labels_df,
        [*VOTERS[:3], Voter("own", pattern=r"\bgo die\b")],
    )
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    original_scores, loaded_scores = zip(
        *make_documents_df(spark, rows).select(model.score(), loaded.score()).collect()
    )
    assert (
        original_scores == loaded_scores
        and min(loaded_scores) < 0.1
        and max(loaded_scores) > 0.9
    )
    assert model.electorate.learned and loaded.accuracies() == model.accuracies()
    np.testing.assert_equal(vars(loaded.label_model), vars(model.label_model))
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, path)


def test_tiny_and_empty_corpora(spark):
    assert_rows_equal(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS)).drop("score"),
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert (
        score_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at most 15 voters"):
        VoterEnsemble([*VOTERS, Voter("one too many")])


def test_held_out_labels_are_predicted_without_leakage(spark, medium_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    # Flip the held-out labels so that a model trained on them would misclassify these documents.
    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scored, scored_flipped = (
        toxicity_scores(spark, data_dir).orderBy("doc_id").collect()
        for data_dir in (medium_dir, tmp_path)
    )
    assert [row.score for row in scored_flipped] == pytest.approx(
        [row.score for row in scored], abs=1e-6
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )
