"""Toxicity classifier: a convolutional network (see ``convolution``) with per-language decision thresholds.

The network is most confident in the language with the most examples, so a global threshold would have lower
recall in the others. Each language's threshold is calibrated on out-of-fold predictions. The language is
detected from the text, so scores depend only on the text. Scoring is a single pass with no shuffle, and the
model has a fixed size of 16 MB.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.llm.arrays import slice_texts
from tidebook.llm.calibration import fit_logistic, sigmoid
from tidebook.llm.columns import map_texts
from tidebook.llm.convolution import TextCNN, EncodedTexts, fit_network
from tidebook.llm.languages import LANGUAGES, detect_languages
from tidebook.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
)
from tidebook.llm.words import SPLIT_ON_PUNCTUATION, split_words

_NUM_FOLDS = 3


class ToxicityModel(NamedTuple):
    """A trained network and its per-language logit thresholds, in ``LANGUAGES`` order."""

    network: TextCNN
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        logits = self.network.logits(EncodedTexts.of(words))
        return pa.array(sigmoid(logits - self.thresholds[detect_languages(words)]))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 250,
) -> ToxicityModel:
    """Train for ``steps`` mini-batches on a sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and the column named by ``label``, which is 1 for toxic texts; see
    ``sample_labelled_texts`` for null and duplicate handling. If only one class is present, all scores are
    close to that class's label. With no labels, all scores are 0.5.
    """
    texts, targets, weights = sample_labelled_texts(
        documents, labels, label, max_rows, max_bytes
    )
    return fit_toxicity_model(texts, targets, steps, weights)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col``, a toxicity score from 0 to 1 for the full text. In any language, 0.5 or above is toxic.

    Null and empty texts get the same score as a text of out-of-vocabulary words.
    """
    network_bc = documents.sparkSession.sparkContext.broadcast(tuple(model.network))
    thresholds = model.thresholds
    scores = map_texts(
        "text",
        lambda: ToxicityModel(TextCNN(*network_bc.value), thresholds).scores,
        "double",
    )
    return documents.withColumn(output_col, scores)


def fit_toxicity_model(
    texts: pa.Array, labels: np.ndarray, steps: int, weights: np.ndarray | float = 1.0
) -> ToxicityModel:
    """Fit the network on all examples and calibrate the thresholds on out-of-fold logits.

    The sample ``weights`` apply only to calibration.
    """
    chunks = [
        split_words(texts[row_slice], SPLIT_ON_PUNCTUATION)
        for row_slice in (slice(0), *slice_texts(texts))
    ]
    sequences = reduce(EncodedTexts.followed_by, map(EncodedTexts.of, chunks))
    indices = np.arange(len(labels))
    logits = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        fold_network = fit_network(
            sequences, labels, indices[indices % _NUM_FOLDS != fold], steps
        )
        logits[fold::_NUM_FOLDS] = fold_network.logits(
            sequences.take(indices[fold::_NUM_FOLDS])
        )
    thresholds = calibrate_thresholds(
        logits,
        labels,
        np.concatenate([detect_languages(words) for words in chunks]),
        weights,
    )
    return ToxicityModel(fit_network(sequences, labels, indices, steps), thresholds)


def calibrate_thresholds(
    logits: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return, for each language, the logit at which the calibrated toxicity probability is 0.5.

    Each threshold is a shared intercept plus a regularized per-language offset, so languages with few
    examples shrink toward the shared value.
    """
    design_matrix = np.column_stack([np.ones(len(LANGUAGES)), np.eye(len(LANGUAGES))])
    return -design_matrix @ fit_logistic(
        design_matrix[languages], labels, base=logits, ridge=1.0, counts=weights
    )
