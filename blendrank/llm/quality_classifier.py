"""A quality classifier trained on trusted high-quality documents and unlabelled web text.

Training reads the texts once to build a feature table. All unlabelled rows are used to compute the feature scaling, the
class prior (the fraction of good documents) and the risk. Only the trusted rows are sampled, to a bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    floor,
    posexplode,
    shiftrightunsigned,
    stddev_pop,
    struct,
    xxhash64,
)

from blendrank.functions.quoting import literal
from blendrank.llm.frames import document_key, stage, utf8, workspace
from blendrank.llm.pu_learning import (
    estimate_prior,
    fit_pu_baseline,
    fit_non_negative_pu,
)
from blendrank.llm.task_sums import sum_in_tasks
from blendrank.llm.text_features import N_FEATURES, text_features

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

_SCORE_BINS = 1_000

# Prevents a near-constant feature from dominating after standardisation.
_MIN_STDDEV = 0.02

# The prior estimate is biased upwards. An overestimate lets low-quality text pass, while a slight underestimate is harmless.
_PRIOR_DISCOUNT = 0.95


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`~blendrank.llm.text_features.text_features`, and the estimated class prior."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    intercept: float = 0.0
    prior: float = 0.5

    def score(self, features: str = "features") -> Column:
        """Return the probability, from 0 to 1, that a document is high quality. Documents with no words score 0."""
        terms = " + ".join(
            f"{literal(weight)} * {features}[{index}]"
            for index, weight in enumerate(self.weights)
        )
        return expr(
            f"coalesce(1 / (1 + exp(-({terms} + {literal(self.intercept)}))), 0)"
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Stage one row of ``key`` and ``features`` per document, for :func:`fit_quality_model` and for scoring."""
    return stage(docs.select(document_key(docs).alias("key"), _features_column()))


def fit_quality_model(
    positives: DataFrame, unlabelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model to two outputs of :func:`extract_features`, which may overlap or come from different corpora.

    At most ``max_examples`` positives are collected: those with the smallest hashes, so the sample does not depend on
    partitioning. Unlabelled rows are aggregated in tasks, once per step. Documents with no words are excluded. If that
    leaves either input empty, the default model is returned, which scores 0.5 for every text with at least one word.
    """
    positives, unlabelled = (
        df.filter("features IS NOT NULL") for df in (positives, unlabelled)
    )
    sample = _sample_features(positives, max_examples)
    if not len(sample) or unlabelled.isEmpty():
        return QualityModel()
    mean, stddev = _feature_mean_and_stddev(unlabelled)

    def sum_unlabelled(
        sum_chunk: Callable[[np.ndarray], np.ndarray], result_size: int
    ) -> np.ndarray:
        return sum_in_tasks(
            unlabelled[["features"]],
            lambda rows: sum_chunk((_to_feature_matrix(rows) - mean) / stddev),
            result_size,
        )

    examples = (sample - mean) / stddev, sum_unlabelled

    def build_model(coefficients: np.ndarray, prior: float) -> QualityModel:
        weights = coefficients[:-1] / stddev
        return QualityModel(
            tuple(weights.tolist()), float(coefficients[-1] - weights @ mean), prior
        )

    baseline = build_model(fit_pu_baseline(*examples), prior=0.5)
    prior = estimate_prior(
        _score_histogram(positives, baseline), _score_histogram(unlabelled, baseline)
    )
    return build_model(fit_non_negative_pu(*examples, _PRIOR_DISCOUNT * prior), prior)


def score_documents(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Documents whose ``doc_id`` is in ``trusted`` are the positives, and all documents form the unlabelled set. A score
    depends only on the full text, so identical texts and duplicate rows score the same. Null, empty and blank texts
    score 0. A null id is scored but never trusted. Other columns are ignored, and empty input produces empty output.
    """
    doc_features = extract_features(docs)
    scored = doc_features.select(
        "key.doc_id",
        _fit_to_trusted(doc_features, trusted, max_examples).score().alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Keep the rows for which :func:`score_documents` predicts 1, with all their columns.

    Rows are staged together with their features, so the features are computed once and no text is shuffled.
    """
    doc_features = stage(
        docs.select(
            document_key(docs).alias("key"),
            _features_column(),
            struct("*").alias("row"),
        )
    )
    with workspace():
        model = _fit_to_trusted(stage(doc_features.drop("row")), trusted, max_examples)
    return doc_features.filter(model.score() >= threshold).select("row.*")


def _features_column() -> Column:
    @arrow_udf("array<float>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_features(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return compute_features(utf8("text")).alias("features")


def _fit_to_trusted(
    doc_features: DataFrame, trusted: DataFrame, max_examples: int
) -> QualityModel:
    with workspace():
        positives = stage(
            doc_features.join(
                trusted.select("doc_id"), col("key.doc_id") == col("doc_id"), "semi"
            )
        )
        return fit_quality_model(positives, doc_features, max_examples)


def _sample_features(doc_features: DataFrame, max_examples: int) -> np.ndarray:
    # Prefilter to about twice the sample size, so the number of top-k candidates stays small however many tasks run.
    uniform_hash = shiftrightunsigned(xxhash64("key"), 11) / float(1 << 53)
    sample = (
        doc_features.filter(uniform_hash * doc_features.count() < 2 * max_examples)
        .orderBy(uniform_hash)
        .limit(max_examples)
    )
    return _to_feature_matrix(sample.select("features").toArrow())


def _to_feature_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, N_FEATURES)
    )


def _feature_mean_and_stddev(doc_features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and standard deviation, rounded so that summation order does not affect the weights."""
    values = doc_features.select(posexplode("features").alias("place", "value"))
    moments = np.array(
        sorted(values.groupBy("place").agg(avg("value"), stddev_pop("value")).collect())
    ).round(6)
    return moments[:, 1], np.maximum(moments[:, 2], _MIN_STDDEV)


def _score_histogram(doc_features: DataFrame, model: QualityModel) -> np.ndarray:
    """Count the documents in each score bin, in descending score order."""
    counts = dict(
        doc_features.groupBy(floor((1 - model.score()) * _SCORE_BINS).alias("bin"))
        .count()
        .collect()
    )
    return np.array([counts.get(bin_index, 0) for bin_index in range(_SCORE_BINS + 1)])
