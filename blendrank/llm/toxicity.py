"""A toxicity classifier trained with weak supervision, so it needs few or no labels.

1. Labelled texts, if any, are used to learn lists of words and stems that indicate toxicity.
2. These lists vote on every text as labelling functions (voters), alongside the built-in lists and patterns in
   :mod:`blendrank.llm.toxicity_voters`.
3. :mod:`blendrank.llm.label_model` estimates the voters' accuracies and correlations from all votes.
4. A linear classifier is trained on the label model's posteriors for all texts, using the votes and correlated terms as
   features. It also sees each text with the votes and the voters' terms masked, so it learns words that are on no list.

Texts are never shuffled. Counts are pre-aggregated within each task, and the data collected to the driver is bounded by
the number of voters or by :class:`TrainingLimits`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    sqrt,
    xxhash64,
)

from blendrank.llm.arrays import bounded_batches, sigmoid
from blendrank.llm.frames import stage, utf8, workspace
from blendrank.llm.label_model import LabelModel
from blendrank.llm.sparse_logistic import fit_logistic, compute_logits
from blendrank.llm.terms import WHOLE_WORD, Words
from blendrank.llm.toxicity_voters import VOTERS, VoterEnsemble, Voter
from blendrank.sources.scratch import short_lived_shuffles

THRESHOLD = 0.7

_REG_PARAM = 0.05
_BATCH_BYTES = 1 << 20
_TERM_COUNT_BATCH_SIZE = 1 << 22

# Sample weight of a training example with the votes and the voters' terms masked.
_MASKED_EXAMPLE_WEIGHT = 0.25

# Term frequency is capped per text, since further occurrences add no signal.
_MAX_TERM_FREQUENCY = 3

# Z-score for the Wilson lower bound on the fraction of a term's occurrences that are in toxic texts.
_WILSON_Z = 2.5


@dataclass(frozen=True)
class TrainingLimits:
    """Upper bounds on training size.

    Term lists are learned from at most ``labelled_texts`` texts, sampled by lowest id hash. The lists and the
    classifier each select at most ``terms`` terms, those most associated with toxicity, and the classifier is fitted in
    at most ``passes`` passes. All other steps use every text and every label.
    """

    labelled_texts: int = 50_000
    terms: int = 20_000
    passes: int = 20


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Classifier weights for the ``terms``, the voters and the intercept, plus the label model used to train them."""

    terms: np.ndarray
    weights: np.ndarray
    electorate: VoterEnsemble
    label_model: LabelModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that ``text`` is toxic. Works on any DataFrame."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            tokenized = _tokenize_batches(
                [pa.record_batch({"text": texts})], self.electorate.patterns
            )
            logits = [
                compute_logits(
                    _featurize(words, self.electorate, self.terms)[1], self.weights
                )
                for _, words in tokenized
            ]
            return pa.array(sigmoid(np.concatenate(logits)))

        return score(utf8(text))

    def accuracies(self) -> dict[str, float]:
        """Return the estimated fraction of correct votes for each voter."""
        return dict(zip(self.electorate.names, self.label_model.accuracies.tolist()))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    threshold: float = THRESHOLD,
    voters: Sequence[Voter] = VOTERS,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) for each row.

    The model is trained as in :func:`fit_toxicity_model`. A score depends only on the full text, so identical texts and
    duplicate rows score the same, and toxic content counts wherever it appears, regardless of text length. Null, empty
    and blank texts get the low score of a text with no predictive terms. Rows with a null id are scored but never
    matched to a label. Other columns are ignored, and empty input produces empty output.
    """
    with workspace() as materialize:
        model, features_df = _train(docs, labels, voters, limits)

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(sigmoid(compute_logits(features, model.weights)))

        scored_df = materialize(
            features_df.select("doc_id", score("features").alias("score"))
        )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a model on all of ``docs``, which is scanned three times.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for any subset of the documents. Null labels are ignored, and an id
    with multiple labels is toxic if any of them is 1. Labels only feed into the voters and the label model.
    """
    with workspace():
        return _train(docs, labels, voters, limits)[0]


def _train(
    docs: DataFrame,
    labels: DataFrame | None,
    voters: Sequence[Voter],
    limits: TrainingLimits,
) -> tuple[ToxicityModel, DataFrame]:
    """Train the model and return it with each document's ``doc_id``, ``ballot`` (vote bitmask) and ``features``."""
    texts_df = docs.select("doc_id", utf8("text").alias("text"))
    labels_df = (
        docs.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with short_lived_shuffles(docs.sparkSession):
        ensemble = VoterEnsemble(voters, _learn_terms(texts_df, labels_df, limits))

        def has_toxic_vote(_: pa.RecordBatch, words: Words) -> np.ndarray:
            return ensemble.ballots(words) & ensemble.toxic_bits > 0

        correlated_terms = _select_correlated_terms(
            texts_df, has_toxic_vote, 0.5, limits.terms, ensemble.patterns
        )
    vocabulary = np.append(
        ensemble.terms, np.setdiff1d(correlated_terms, ensemble.terms)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches, ensemble.patterns):
            vote_masks, features = _featurize(words, ensemble, vocabulary)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ballot": vote_masks, "features": features}
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ballot BIGINT, features ARRAY<INT>"
    features_df = stage(texts_df.mapInArrow(extract_features, schema))
    label_model = LabelModel.fit(
        *_count_vote_patterns(features_df, labels_df), ensemble.sides
    )
    examples_df = stage(
        _build_training_examples(
            features_df,
            label_model,
            unlisted=range(len(ensemble.terms), len(vocabulary)),
        )
    )
    initial_weights = np.append(
        np.zeros(len(vocabulary) + len(ensemble.names)),
        -np.log(1 / label_model.prior - 1),
    )
    weights = fit_logistic(examples_df, initial_weights, _REG_PARAM, limits.passes)
    return ToxicityModel(vocabulary, weights, ensemble, label_model), features_df


def _build_training_examples(
    features_df: DataFrame, label_model: LabelModel, unlisted: range
) -> DataFrame:
    """Build two examples per text, with all features and with only the ``unlisted`` ones, and aggregate duplicates."""

    @arrow_udf("double")
    def posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(vote_masks.to_numpy()))

    masked_expr = f"filter(features, place -> place >= {unlisted.start} AND place < {unlisted.stop})"
    stack_expr = f"stack(2, features, 1D, {masked_expr}, {_MASKED_EXAMPLE_WEIGHT}D) AS (features, weight)"
    examples_df = features_df.withColumn("posterior", posterior("ballot")).selectExpr(
        "posterior", stack_expr
    )
    agg_exprs = "sum(weight) AS n_texts", "sum(weight * posterior) AS n_marked"
    return examples_df.groupBy("features").agg(*map(expr, agg_exprs))


def _learn_terms(
    texts_df: DataFrame, labels_df: DataFrame, limits: TrainingLimits
) -> list[int]:
    """Return the terms that are the strongest toxicity signal in at least two toxic texts, strongest first.

    Only each text's top-ranked term counts; otherwise many duplicates of a text would make all its rare words look
    abusive.
    """
    sampled_labels_df = labels_df.orderBy(xxhash64("doc_id")).limit(
        limits.labelled_texts
    )
    labelled_df = stage(
        texts_df.join(broadcast(sampled_labels_df), "doc_id").select("text", "toxic")
    )
    base_rate = labelled_df.agg(avg("toxic")).first()[0] or 0.0
    candidates = _select_correlated_terms(
        labelled_df,
        lambda batch, _: batch["toxic"].to_numpy(),
        (1 + base_rate) / 2,
        limits.terms,
    )

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _tokenize_batches(batches):
            word_indices, ranks = words.among(candidates)
            best_ranks = np.full(words.n_texts, len(candidates))
            np.minimum.at(best_ranks, words.owners[word_indices], ranks)
            yield pa.record_batch({"place": best_ranks[best_ranks < len(candidates)]})

    counts_df = (
        labelled_df.filter("toxic = 1")
        .mapInArrow(select_top_terms, "place BIGINT")
        .groupBy("place")
        .count()
    )
    return [
        int(candidates[row.place])
        for row in sorted(counts_df.filter("count > 1").collect())
    ]


def _select_correlated_terms(
    texts_df: DataFrame,
    is_positive: Callable[[pa.RecordBatch, Words], np.ndarray],
    min_rate: float,
    max_terms: int,
    patterns: Sequence[str] = (),
) -> np.ndarray:
    """Return the terms whose positive rate has a Wilson lower bound of at least ``min_rate``, highest first.

    The positive rate is the fraction of a term's occurrences that are in positive texts. Each distinct word in a text
    is one occurrence, so a stem counts once per word form. Ties are broken by longest stem first.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def aggregate_buffer() -> list[pa.RecordBatch]:
            by_term = pa.Table.from_batches(buffer).group_by("term", use_threads=False)
            counts = by_term.aggregate([([], "count_all"), ("mark", "sum")])
            return counts.select(["term", "count_all", "mark_sum"]).to_batches(1 << 16)

        buffer = []
        for batch, words in _tokenize_batches(batches, patterns):
            labels = is_positive(batch, words).astype(np.int8)
            words = words.distinct()
            has_term = words.terms != 0
            labels = labels[words.owners].repeat(has_term.sum(axis=1))
            buffer.append(
                pa.record_batch({"term": words.terms[has_term], "mark": labels})
            )
            if sum(map(len, buffer)) > _TERM_COUNT_BATCH_SIZE:
                yield from aggregate_buffer()
                buffer = []
        yield from aggregate_buffer() if buffer else []

    grouped = texts_df.mapInArrow(
        count_terms, "term BIGINT, count_all BIGINT, mark_sum BIGINT"
    ).groupBy("term")
    n = F.sum("count_all")
    k = F.sum("mark_sum").cast("double")
    z = _WILSON_Z
    rates_df = grouped.agg(
        (
            (k + z**2 / 2 - z * sqrt(k * (n - k) / n + z**2 / 4)) / (n + z**2)
        ).alias("share")
    )
    sort_keys = desc("share"), col("term").bitwiseAND(WHOLE_WORD).desc(), "term"
    return (
        rates_df.filter(col("share") >= min_rate)
        .orderBy(*sort_keys)
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _count_vote_patterns(
    features_df: DataFrame, labels_df: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct vote bitmasks, their unlabelled text counts, and their clean and toxic text counts."""
    grouped = features_df.join(labels_df.hint("merge"), "doc_id", "left").groupBy(
        "ballot"
    )
    counts_df = grouped.agg(
        *(count_if(col("toxic").eqNullSafe(label)) for label in (None, 0, 1))
    )
    vote_masks, unlabelled, *labelled = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("ballot")
    )
    return vote_masks, unlabelled, np.array(labelled)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], patterns: Sequence[str] = ()
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in bounded_batches(batches, "text", _BATCH_BYTES):
        yield batch, Words.of(
            [text.decode(errors="replace") for text in batch["text"].to_pylist()],
            patterns,
        )


def _featurize(
    words: Words, ensemble: VoterEnsemble, vocabulary: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's vote bitmask and feature indices.

    The features are its terms' indices in ``vocabulary``, repeated per occurrence up to a cap, followed by its votes.
    """
    vote_masks, (word_indices, feature_indices) = ensemble.ballots(words), words.among(
        vocabulary
    )
    vote_rows, voter_indices = np.nonzero(
        vote_masks[:, None] >> np.arange(len(ensemble.names)) & 1
    )
    packed_keys = np.append(
        words.owners[word_indices] << 32 | feature_indices,
        vote_rows << 32 | len(vocabulary) + voter_indices,
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    text_indices, feature_indices = np.divmod(
        unique_keys.repeat(np.minimum(counts, _MAX_TERM_FREQUENCY)), 1 << 32
    )
    offsets = np.searchsorted(text_indices, np.arange(words.n_texts + 1))
    return vote_masks, pa.ListArray.from_arrays(
        offsets.astype(np.int32), feature_indices.astype(np.int32)
    )
