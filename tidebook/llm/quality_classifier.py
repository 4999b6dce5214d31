"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by hashed n-grams of its tokens and token shapes; shapes let the model generalise style to
unseen words. Each binary feature is scaled by its log-count ratio between high- and low-quality texts, and a
linear model with hinge loss is fitted to the normalised vectors by dual coordinate descent (Hsieh et al., 2008).
Scoring takes a single pass with no shuffle, and the model has a fixed size of 16 MB.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.llm import arrays
from tidebook.llm.calibration import fit_logistic, sigmoid, smooth_labels
from tidebook.llm.columns import map_texts
from tidebook.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
)
from tidebook.llm.words import (
    SPLIT_KEEP_PUNCTUATION,
    TokenizedTexts,
    hash_binaries,
    mix_hashes,
    hash_shingles,
    split_words,
)
from tidebook.operators.joins import unique_column_name

logger = logging.getLogger(__name__)

_FEATURE_BITS = 21
# Feature extraction uses about 70 times as much memory as the input text.
_SLICE_BYTES = 2**19
_TOKEN_WIDTHS = (1, 2)
_SHAPE_WIDTHS = (2, 4)
_NUM_FOLDS = 4
_MAX_EPOCHS = 200
_TOLERANCE = 0.02


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and weights, with the ``slope`` and ``shift`` that calibrate margins to logits.

    ``converged`` is false if coordinate descent hit the epoch limit before reaching the tolerance.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    converged: bool = True

    def margins(self, features: list[np.ndarray]) -> np.ndarray:
        return (
            np.array(
                [
                    self.weights[row] @ _build_feature_vector(self.ratios, row)
                    for row in features
                ],
                float,
            )
            + self.bias
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.slope * self.margins(extract_features(texts)) + self.shift)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    cost: float = 4.0,
    max_epochs: int = _MAX_EPOCHS,
) -> QualityModel:
    """Train the model on at most ``max_rows`` labelled documents with at most ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and the column named by ``label``, which is 1 for high-quality texts; see
    ``sample_labelled_texts`` for edge cases. ``cost`` is the SVM's C parameter, trading off hinge loss against the
    weight norm. With a single class, every text scores close to that class; with no labels, every text scores 0.5.
    If training does not converge within ``max_epochs``, a warning is logged and ``converged`` is false.
    """
    texts, targets, sample_weights = sample_labelled_texts(
        documents, labels, label, max_rows, max_bytes
    )
    return fit_quality_model(texts, targets, cost, sample_weights, max_epochs)


def score_quality(
    documents: DataFrame, model: QualityModel, score_column: str = "score"
) -> DataFrame:
    """Add ``score_column``, the probability that the full text is high quality.

    Null and empty texts get the model's prior.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    scores = map_texts(
        "text",
        lambda: QualityModel(*broadcast_model.value).scores,
        "double",
        _SLICE_BYTES,
    )
    return documents.withColumn(score_column, scores)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    score_column = unique_column_name(documents, "_score")
    return (
        score_quality(documents, model, score_column)
        .where(col(score_column) >= min_score)
        .drop(score_column)
    )


def fit_quality_model(
    texts: pa.Array,
    labels: np.ndarray,
    cost: float,
    sample_weights: np.ndarray | float = 1.0,
    max_epochs: int = _MAX_EPOCHS,
) -> QualityModel:
    """Fit the model on all examples and calibrate it on out-of-fold margins.

    ``sample_weights`` applies only to the calibration.
    """
    features = [
        row
        for batch in arrays.slice_texts(texts, _SLICE_BYTES)
        for row in extract_features(texts[batch])
    ]
    margins = np.zeros(len(labels))
    folds = np.arange(len(labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        fold_model = _fit_linear_svm(
            [features[row] for row in train_indices],
            labels[train_indices],
            cost,
            max_epochs,
        )
        margins[fold::_NUM_FOLDS] = fold_model.margins(features[fold::_NUM_FOLDS])
    design_matrix = np.column_stack([margins, np.ones(len(labels))])
    slope, shift = fit_logistic(
        design_matrix,
        smooth_labels(labels),
        base=margins,
        ridge=0.1,
        counts=sample_weights,
    )
    return _fit_linear_svm(features, labels, cost, max_epochs)._replace(
        slope=max(1 + slope, 0.0), shift=shift
    )


def extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct hashed n-gram feature indices of each text."""
    words = split_words(texts, SPLIT_KEEP_PUNCTUATION, lower_case=False)
    vocab_hashes = hash_binaries(words.vocabulary)
    keys = []
    for hashes, widths in (
        (vocab_hashes[words.codes], _TOKEN_WIDTHS),
        (_hash_token_shapes(words, vocab_hashes), _SHAPE_WIDTHS),
    ):
        for width in widths:
            ngram_hashes, offsets = hash_shingles(hashes, words.offsets, width)
            buckets = (ngram_hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            keys.append(
                arrays.distinct(
                    arrays.offsets_to_row_indices(offsets) << _FEATURE_BITS | buckets
                )
            )
    keys = arrays.distinct(np.concatenate(keys))
    starts = np.searchsorted(keys, np.arange(1, len(texts)) << _FEATURE_BITS)
    return np.split((keys & (2**_FEATURE_BITS - 1)).astype(np.int32), starts)


def _hash_token_shapes(words: TokenizedTexts, vocab_hashes: np.ndarray) -> np.ndarray:
    """Hash each token's shape: letter case, numeric, or repeat of the previous token. Punctuation is its own shape."""
    vocabulary = words.vocabulary.view(pa.large_string())
    predicates = (pc.ascii_is_upper, pc.ascii_is_lower, pc.ascii_is_decimal)
    shape_codes = np.select(
        [
            predicate(vocabulary).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ],
        [2, 3, 4],
        5,
    )
    data, offsets = arrays.unpack_bytes(vocabulary)
    is_punctuation = (
        np.frombuffer(SPLIT_KEEP_PUNCTUATION, np.uint8)[data[offsets[:-1]]] == 1
    )
    shapes = mix_hashes(
        np.where(is_punctuation, vocab_hashes, shape_codes.astype(np.uint64))
    )[words.codes]

    is_repeat = ~arrays.run_start_mask(words.codes)
    is_repeat[words.offsets[words.offsets < len(is_repeat)]] = False
    shapes[is_repeat] = 1
    return shapes


def _build_feature_vector(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / max(np.sqrt(values @ values), 1.0)


def _compute_log_count_ratios(
    features: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class 0.

    Smoothing shrinks rare features towards 0, regardless of class imbalance.
    """
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for row, label in zip(features, labels):
        counts[label, row] += 1
    class_sizes = np.bincount(labels, minlength=2).astype(np.float32)[:, None] + 1
    rates = counts / class_sizes + 2 / class_sizes.sum()
    return np.where(counts.sum(axis=0) > 1, np.log(rates[1] / rates[0]), 0)


def _fit_linear_svm(
    features: list[np.ndarray], labels: np.ndarray, cost: float, max_epochs: int
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, updating one dual variable at a time until convergence."""
    ratios = _compute_log_count_ratios(features, labels)
    features = [row[ratios[row] != 0] for row in features]
    vectors = [_build_feature_vector(ratios, row) for row in features]
    weights, bias = np.zeros_like(ratios), 0.0
    alphas = [0.0] * len(labels)
    signs = (2.0 * labels - 1).tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_delta = 0.0
        for i in rng.permutation(len(labels)).tolist():
            row, vector, sign = features[i], vectors[i], signs[i]
            gradient = sign * (float(weights[row] @ vector) + bias) - 1
            # The bias is treated as the weight of a constant feature equal to 1.
            new_alpha = min(
                max(alphas[i] - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if delta := new_alpha - alphas[i]:
                alphas[i] = new_alpha
                weights[row] += delta * sign * vector
                bias += delta * sign
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            return QualityModel(ratios, weights, bias)
    logger.warning(
        "the quality model has not converged in %d epochs; allow more, or lower the cost",
        max_epochs,
    )
    return QualityModel(ratios, weights, bias, converged=False)
