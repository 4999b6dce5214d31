"""A small convolutional network for text classification (Kim, 2014), implemented in NumPy.

A word's embedding is the sum of several rows of a hashed embedding table: two for the word, to limit the impact
of a hash collision, and one per stem, so that inflected forms share parameters. Convolutional filters of several
widths are applied to the embeddings, followed by global max pooling and a linear layer that outputs the logit.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidebook.llm import arrays
from tidebook.llm.calibration import sigmoid
from tidebook.llm.words import TokenizedTexts, hash_binaries, mix_hashes

EMBEDDING_ROWS = 2**19
EMBEDDING_DIM = 8
STEM_BYTES = (4, 6)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are padded to the maximum width. This mask selects the weights each filter actually uses.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_POSITIONS_PER_CHUNK = 2**13
_BATCH_SIZE = 32
_INITIAL_LEARNING_RATE = 0.06
_EMBEDDING_LEARNING_RATE = 0.002
_USES_THAT_COUNT = 3
_FREQUENT_USES = 30
_DEVIATIONS = 3


class EncodedTexts(NamedTuple):
    """Texts as ``codes`` indexing ``probes``, which lists each word's embedding rows. Each is right-padded with -1."""

    probes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokenized: TokenizedTexts) -> EncodedTexts:
        hashes = [hash_binaries(tokenized.vocabulary)] * 2
        for size in STEM_BYTES:
            stems = pc.binary_slice(tokenized.vocabulary, 0, size).dictionary_encode()
            hashes.append(hash_binaries(stems.dictionary)[stems.indices.to_numpy()])
        salted = np.column_stack(hashes) + np.arange(len(hashes), dtype=np.uint64)
        embedding_indices = (mix_hashes(salted) % np.uint64(EMBEDDING_ROWS)).astype(
            np.int32
        )
        codes = np.insert(
            tokenized.codes, np.repeat(tokenized.offsets[1:], _MAX_FILTER_WIDTH), -1
        )
        return cls(
            embedding_indices,
            codes,
            arrays.lengths_to_offsets(tokenized.counts + _MAX_FILTER_WIDTH),
        )

    def followed_by(self, other: EncodedTexts) -> EncodedTexts:
        codes = np.where(other.codes < 0, -1, other.codes + len(self.probes))
        offsets = other.offsets[1:] + self.offsets[-1]
        return EncodedTexts(
            *map(np.concatenate, zip(self, (other.probes, codes, offsets)))
        )

    def take(self, indices: np.ndarray) -> EncodedTexts:
        """Select the texts at ``indices``, pruning the vocabulary to the words they use."""
        lengths = np.diff(self.offsets)[indices]
        used_codes, codes = np.unique(
            self.codes[arrays.ranges(self.offsets[indices], lengths)],
            return_inverse=True,
        )
        return EncodedTexts(
            self.probes[used_codes[1:]],
            codes.astype(np.int32) - 1,
            arrays.lengths_to_offsets(lengths),
        )


class TextCNN(NamedTuple):
    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: EncodedTexts) -> np.ndarray:
        """Return one logit per text. Positions are processed in chunks to support texts of any length."""
        embeddings = self._vectors(texts)
        pooled = np.full(
            (len(texts.offsets) - 1, len(self.filters)), -np.inf, np.float32
        )
        for start in range(0, len(texts.codes), _POSITIONS_PER_CHUNK):
            stop = min(start + _POSITIONS_PER_CHUNK, len(texts.codes))
            first, last = np.searchsorted(texts.offsets, [start, stop - 1], "right") - 1
            _, responses = self._respond(texts, embeddings, start, stop)
            chunk_max = np.maximum.reduceat(
                responses,
                np.maximum(texts.offsets[first : last + 1] - start, 0),
                axis=1,
            )
            np.maximum(
                pooled[first : last + 1], chunk_max.T, out=pooled[first : last + 1]
            )
        return (
            np.maximum(pooled + self.filter_biases, 0).astype(float) @ self.output
            + self.output_bias
        )

    def gradients(
        self, texts: EncodedTexts, targets: np.ndarray
    ) -> tuple[np.ndarray, TextCNN]:
        """Return embedding row indices and the gradients of the summed log loss.

        The embedding table gradient is sparse: its rows correspond, in order, to the returned indices.
        """
        windows, responses = self._respond(
            texts, self._vectors(texts), 0, len(texts.codes)
        )
        max_positions = np.array(
            [
                start + responses[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(texts.offsets)
            ]
        )
        hidden = np.maximum(
            responses[np.arange(len(responses)), max_positions] + self.filter_biases, 0
        )
        errors = sigmoid(hidden @ self.output + self.output_bias) - targets
        pooled_grads = errors[:, None] * self.output * (hidden > 0)

        codes = texts.codes[
            max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        embedding_grads = (pooled_grads[..., None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )[codes >= 0]
        return texts.probes[codes[codes >= 0]].ravel(), TextCNN(
            table=np.repeat(embedding_grads, texts.probes.shape[1], axis=0),
            filters=np.einsum("tf,tfw->fw", pooled_grads, windows[max_positions])
            * _FILTER_MASK,
            filter_biases=pooled_grads.sum(axis=0),
            output=errors @ hidden,
            output_bias=errors.sum(keepdims=True),
        )

    def _vectors(self, texts: EncodedTexts) -> np.ndarray:
        """Return each word's embedding, followed by a zero vector for padding."""
        embeddings = np.zeros((len(texts.probes) + 1, EMBEDDING_DIM), np.float32)
        for rows in texts.probes.T:
            embeddings[:-1] += self.table.take(rows, axis=0)
        return embeddings

    def _respond(
        self, texts: EncodedTexts, embeddings: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding window starting at each position in ``[start, stop)`` and its filter responses."""
        codes = texts.codes.take(
            np.arange(start, stop + _MAX_FILTER_WIDTH - 1), mode="clip"
        )
        windows = embeddings.take(
            sliding_window_view(codes, _MAX_FILTER_WIDTH), axis=0
        ).reshape(stop - start, -1)
        responses = self.filters @ windows.T
        # Mask windows that start after a text's first padding token, because they overlap the next text.
        masked_positions = (
            texts.offsets[1:, None] - np.arange(1, _MAX_FILTER_WIDTH)
        ).ravel()
        responses[
            :,
            masked_positions[(masked_positions >= start) & (masked_positions < stop)]
            - start,
        ] = -np.inf
        return windows, responses


def fit_network(
    texts: EncodedTexts, labels: np.ndarray, train_indices: np.ndarray, steps: int
) -> TextCNN:
    """Train on the texts at ``train_indices``, using Adam for the dense layers and SGD for the embedding table."""
    rng = np.random.default_rng(0)
    network = _init_network(texts, labels, train_indices)
    if not len(train_indices):
        return network
    # Oversample the minority class, but not so much that the model overfits its mislabelled texts.
    sampling_weights = 1 / np.sqrt(
        np.bincount(labels[train_indices])[labels[train_indices]]
    )
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network[1:]] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(
            train_indices, _BATCH_SIZE, p=sampling_weights / sampling_weights.sum()
        )
        rows, gradients = network.gradients(texts.take(batch), labels[batch])
        np.subtract.at(
            network.table,
            rows,
            (_EMBEDDING_LEARNING_RATE * gradients.table).astype(np.float32),
        )
        learning_rate = _INITIAL_LEARNING_RATE * (1 - step / steps)
        for layer, gradient, first_moment, second_moment in zip(
            network[1:], gradients[1:], first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _init_network(
    texts: EncodedTexts, labels: np.ndarray, train_indices: np.ndarray
) -> TextCNN:
    """Initialize the network from per-class occurrence counts.

    Max pooling backpropagates only through the highest-scoring window, so a random initialization would seldom
    learn a rare word. The first embedding dimension is therefore initialized to each row's association with
    class 1, and every filter starts with a large weight on it. Rows for rare words get no random initialization,
    and rows for unseen words stay at zero.
    """
    counts = np.zeros((2, EMBEDDING_ROWS), np.float32)
    for text_index in train_indices:
        codes = texts.codes[
            texts.offsets[text_index] : texts.offsets[text_index + 1]
            - _MAX_FILTER_WIDTH
        ]
        rows, occurrences = np.unique(texts.probes[codes], return_counts=True)
        counts[labels[text_index], rows] += np.minimum(occurrences, _USES_THAT_COUNT)
    # Lower bound of the Wilson score interval for the proportion of each row's occurrences in class 1.
    totals = counts.sum(axis=0)
    positive_prior = (labels[train_indices].sum() + 1) / (len(train_indices) + 2)
    margin = _DEVIATIONS * np.sqrt(
        counts.prod(axis=0) / np.maximum(totals, 1) + _DEVIATIONS**2 / 4
    )
    lower_bound = (counts[1] + _DEVIATIONS**2 / 2 - margin) / (totals + _DEVIATIONS**2)

    rng = np.random.default_rng(1)
    table = np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32)
    frequent_rows = np.flatnonzero(totals >= _FREQUENT_USES)
    table[frequent_rows] = rng.normal(0, 0.03, (len(frequent_rows), EMBEDDING_DIM))
    table[:, 0] = np.maximum(lower_bound - positive_prior, 0) / (1 - positive_prior)
    filters = (rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK).astype(np.float32)
    filters[:, 0] += 1
    return TextCNN(
        table,
        filters,
        *np.zeros((2, len(filters)), np.float32),
        np.zeros(1, np.float32),
    )
