"""Text quality classifier that needs only positive examples, using the unlabelled corpus in place of negatives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from finstress.llm.positive_unlabelled import estimate_prior, minimise_risk, sigmoid
from finstress.llm.quality_features import N_STYLE, N_VOCABULARY, extract_text_features
from finstress.llm.ragged import matrix_to_list_array
from finstress.llm.workers import map_texts

MIN_SCORE = 0.7

# L2 penalties, scaled by 1 / sqrt(sample size) when fitting. Vocabulary features have the most sampling noise.
_STYLE_PENALTY = 0.003
_VOCABULARY_PENALTY = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over ``extract_text_features``. ``prior`` is the assumed fraction of high-quality documents."""

    weights: np.ndarray
    bias: float
    prior: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            sigmoid((features * self.weights).sum(axis=1) + self.bias)
            * features.any(axis=1)
        )


def fit_quality_model(
    trusted: DataFrame,
    corpus: DataFrame,
    prior: float | None = None,
    sample_rows: int = 10_000,
) -> QualityModel:
    """Fit a quality model on the ``text`` of the ``trusted`` documents and the unlabelled ``corpus``.

    At most ``sample_rows`` full texts are sampled from each input by a hash of ``doc_id``. ``prior`` is the fraction of
    high-quality documents in the corpus, and is estimated from the two samples if omitted. Texts without words are
    ignored. If either sample has fewer than two usable texts, there is no evidence for rejecting any text, so the
    model accepts every text that has words.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    positives = _sample_features(trusted, sample_rows)
    unlabelled = _sample_features(corpus, sample_rows)
    return fit_features(positives, unlabelled, prior)


def fit_features(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a quality model on positive and unlabelled feature matrices from ``extract_text_features``."""
    if min(len(positives), len(unlabelled)) < 2:
        return QualityModel(np.zeros(N_STYLE + N_VOCABULARY), np.inf, 1.0)
    pos_mean = positives.mean(axis=0)
    design_matrices = [
        np.pad(features - pos_mean, ((0, 0), (0, 1)), constant_values=1)
        for features in (positives, unlabelled)
    ]
    l2_strengths = (
        np.float32([_STYLE_PENALTY, _VOCABULARY_PENALTY, 0])
        / min(map(len, design_matrices)) ** 0.5
    )
    penalties = np.repeat(l2_strengths, [N_STYLE, N_VOCABULARY, 1])
    prior = prior or estimate_prior(*design_matrices, penalties)
    *weights, bias = minimise_risk(*design_matrices, prior, penalties).astype(
        np.float64
    )
    return QualityModel(np.array(weights), float(bias - pos_mean @ weights), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the full ``text`` is high quality.

    The score depends only on the text, so duplicate texts get the same score. A text that is null or has no words
    scores 0. An existing ``score`` column is replaced, and other columns pass through. Empty input returns no rows.
    """
    return docs.withColumn(
        "score",
        map_texts(docs.sparkSession, col("text"), model.probabilities, "double"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") >= min_score).select("row.*")


def _sample_features(docs: DataFrame, sample_rows: int) -> np.ndarray:
    """Collect features for the rows with the smallest ``doc_id`` hashes, prefiltering so few texts are processed."""
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    sample_rate = 1.1 * sample_rows / max(docs.count(), 1)
    features_col = map_texts(
        docs.sparkSession,
        col("text"),
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<float>",
    )
    sampled = docs.filter(uniform_hash < sample_rate).select(
        uniform_hash.alias("draw"), features_col.alias("features")
    )
    values = (
        sampled.orderBy("draw", "features")
        .limit(sample_rows)
        .toArrow()["features"]
        .combine_chunks()
        .flatten()
    )
    matrix = values.to_numpy().reshape(-1, N_STYLE + N_VOCABULARY)
    return matrix[matrix.any(axis=1)]
