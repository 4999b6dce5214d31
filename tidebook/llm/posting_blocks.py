"""Inverted index shard with posting lists split into blocks of similar documents (based on Bruch et al., 2024).

A document is a sparse vector of per-term *impacts*, and its score is the dot product of that vector with the query
weights. Each posting list is clustered into blocks by vector similarity. A block's *summary* is the element-wise
maximum of its vectors, rounded up, so its dot product with a query is an upper bound on the block's scores.

Term ids run from the most frequent term to the rarest, and a search traverses posting lists in the reverse order.
A document is scored or pruned once, in the list of the rarest term it shares with the query. A summary therefore only
needs the terms up to that of its own list, which makes it smaller and its bound tighter. All such terms are retained.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import zstandard

from tidebook.llm import arrays
from tidebook.llm.words import mix_hashes

MAX_IMPACT = 1_000_000
# Summaries quantize each maximum to one byte, in multiples of this step.
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
_SKETCH_SIZE = 128
# A document with more terms gets its own block in every list, or summary size would be quadratic in its term count.
_MAX_CLUSTERED_TERMS = 2048
_MAX_ENTRIES_PER_BATCH = 2**17


class TopKCollector:
    """Tracks the top ``size`` documents for a query, along with counts of blocks skipped and documents scored."""

    def __init__(self, size: int) -> None:
        self._size = size
        self.scores = self.doc_ids = np.empty(0, np.int64)
        self.has_no_id = np.empty(0, bool)
        self.blocks_skipped = self.documents_scored = 0

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. Ties are broken by document id."""
        return int(self.scores[-1]) if len(self.scores) == self._size else 1

    def offer(
        self, scores: np.ndarray, doc_ids: np.ndarray, has_no_id: np.ndarray
    ) -> None:
        self.documents_scored += len(scores)
        if (is_competitive := scores >= self.threshold).any():
            current = (self.scores, self.doc_ids, self.has_no_id)
            candidates = (scores, doc_ids, has_no_id)
            scores, doc_ids, has_no_id = (
                np.concatenate([old, new[is_competitive]])
                for old, new in zip(current, candidates)
            )
            top_k = np.lexsort((doc_ids, has_no_id, -scores))[: self._size]
            self.scores, self.doc_ids, self.has_no_id = (
                scores[top_k],
                doc_ids[top_k],
                has_no_id[top_k],
            )


@dataclass(frozen=True)
class IndexShard:
    """An index shard stored as four ragged arrays: document vectors, blocks per term, documents per block and block
    summaries. Single-document blocks have no summary, since computing the upper bound would cost as much as scoring.
    """

    doc_ids: np.ndarray
    has_no_id: np.ndarray
    vector_offsets: np.ndarray
    vector_terms: np.ndarray
    vector_impacts: np.ndarray
    list_offsets: np.ndarray
    list_maxima: np.ndarray
    block_offsets: np.ndarray
    block_documents: np.ndarray
    summary_offsets: np.ndarray
    summary_terms: np.ndarray
    summary_steps: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: pa.Array,
        offsets: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        block_size: int,
    ) -> IndexShard:
        """Build a shard from vectors sorted by term id. Every term id up to the maximum must occur in some document."""
        doc_indices = arrays.offsets_to_row_indices(offsets)
        term_order = np.argsort(_downcast(terms), kind="stable")
        list_offsets = arrays.run_offsets(terms[term_order])
        clusters = _cluster_postings(
            doc_indices[term_order],
            list_offsets,
            _compute_sketches(offsets, terms, impacts),
            block_size,
        )
        is_long = (np.diff(offsets) > _MAX_CLUSTERED_TERMS)[doc_indices[term_order]]
        clusters[is_long] = len(doc_ids) + doc_indices[term_order[is_long]]

        block_keys = terms[term_order] * 2 * len(doc_ids) + clusters
        block_order = np.argsort(block_keys, kind="stable")
        postings = term_order[block_order]
        block_offsets = arrays.run_offsets(block_keys[block_order])
        summaries = _build_block_summaries(
            terms << 8 | -(-impacts // _QUANTIZATION_STEP),
            offsets[doc_indices[postings]],
            postings,
            block_offsets,
        )
        return cls(
            *(
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.is_null().to_numpy(zero_copy_only=False),
            ),
            *(offsets, _downcast(terms), _downcast(impacts)),
            *(
                np.searchsorted(block_offsets, list_offsets),
                np.maximum.reduceat(impacts[term_order], list_offsets[:-1]),
            ),
            *(block_offsets, _downcast(doc_indices[postings]), *summaries),
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard as a compressed, single-row Arrow IPC stream."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        batch = pa.record_batch(
            {
                name: arrays.pack_lists(array, [0, len(array)])
                for name, array in values.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write(batch)
        return zstandard.compress(memoryview(sink.getvalue()), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> IndexShard:
        batch = pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch()
        return cls(
            *(column.values.to_numpy(zero_copy_only=False) for column in batch.columns)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Pass every potential top-k document to ``collector``. Terms must be distinct and weights non-negative."""
        query = np.zeros(len(self.list_maxima), np.int64)
        query[terms] = weights
        terms = np.sort(terms)
        upper_bounds = np.cumsum(query[terms] * self.list_maxima[terms])
        is_unvisited = np.ones(len(self.doc_ids), bool)
        for term, upper_bound in zip(terms[::-1].tolist(), upper_bounds[::-1].tolist()):
            if upper_bound < collector.threshold:
                return
            blocks = slice(self.list_offsets[term], self.list_offsets[term + 1] + 1)
            is_competitive = self._may_reach(
                self.summary_offsets[blocks], query, collector.threshold
            )
            collector.blocks_skipped += len(is_competitive) - np.count_nonzero(
                is_competitive
            )
            offsets = self.block_offsets[blocks]
            doc_indices = self.block_documents[offsets[0] : offsets[-1]]
            candidates = doc_indices[
                np.repeat(is_competitive, np.diff(offsets)) & is_unvisited[doc_indices]
            ].astype(np.int64)
            is_unvisited[doc_indices] = False
            if len(candidates):
                collector.offer(
                    self._scores(candidates, query),
                    self.doc_ids[candidates],
                    self.has_no_id[candidates],
                )

    def _may_reach(
        self, offsets: np.ndarray, query: np.ndarray, threshold: int
    ) -> np.ndarray:
        entries = slice(offsets[0], offsets[-1])
        products = query[self.summary_terms[entries]] * self.summary_steps[entries]
        return (
            _QUANTIZATION_STEP * arrays.row_sums(products, offsets - offsets[0])
            >= threshold
        ) | (np.diff(offsets) == 0)

    def _scores(self, doc_indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        starts = self.vector_offsets[doc_indices]
        lengths = self.vector_offsets[doc_indices + 1] - starts
        entries = arrays.ranges(starts, lengths)
        products = query[self.vector_terms[entries]] * self.vector_impacts[entries]
        return np.add.reduceat(products, arrays.lengths_to_offsets(lengths)[:-1])


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _compute_sketches(
    offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray
) -> np.ndarray:
    """Hash documents into short, IDF-weighted unit vectors whose dot products approximate cosine similarity."""
    n_documents = len(offsets) - 1
    doc_freqs = np.bincount(terms)
    hashes = mix_hashes(np.arange(1, len(doc_freqs) + 1, dtype=np.uint64)).view(
        np.int64
    )
    signed_idf = np.sign(hashes) * np.log1p(n_documents / doc_freqs)
    buckets = (
        arrays.offsets_to_row_indices(offsets) * _SKETCH_SIZE
        + (hashes % _SKETCH_SIZE)[terms]
    )
    sums = np.bincount(
        buckets, signed_idf[terms] * impacts, n_documents * _SKETCH_SIZE
    ).reshape(n_documents, -1)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _cluster_postings(
    doc_indices: np.ndarray,
    list_offsets: np.ndarray,
    sketches: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Run one k-means assignment step per posting list, using every ``block_size``-th document as a centroid."""
    clusters = np.zeros(len(doc_indices), np.int64)
    for term in np.flatnonzero(np.diff(list_offsets) > block_size).tolist():
        postings = slice(list_offsets[term], list_offsets[term + 1])
        list_sketches = sketches[doc_indices[postings]]
        clusters[postings] = (list_sketches @ list_sketches[::block_size].T).argmax(
            axis=1
        )
    return clusters


def _build_block_summaries(
    entries: np.ndarray,
    starts: np.ndarray,
    postings: np.ndarray,
    block_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, terms and quantized maximum impacts of the block summaries.

    Each posting contributes the ``entries`` from the start of its document up to and including itself. An entry packs
    the term id into the bits above the quantized impact, so in a sorted block each term's last entry is its maximum.
    """
    block_sizes = np.diff(block_offsets)
    prefix_lengths = (postings + 1 - starts) * np.repeat(block_sizes > 1, block_sizes)
    entries_per_block = arrays.row_sums(prefix_lengths, block_offsets)
    term_dtype = np.min_scalar_type(entries.max() >> 8)
    counts, terms, quantized_impacts = [], [], []
    for batch in arrays.slice_by_size(entries_per_block, _MAX_ENTRIES_PER_BATCH):
        posting_slice = slice(block_offsets[batch.start], block_offsets[batch.stop])
        block_keys = np.arange(batch.stop - batch.start + 1) << 40
        keys = entries[
            arrays.ranges(starts[posting_slice], prefix_lengths[posting_slice])
        ]
        keys |= np.repeat(block_keys[:-1], entries_per_block[batch])
        keys.sort()
        maxima = keys[np.roll(arrays.run_start_mask(keys >> 8), -1)]
        counts.append(np.diff(np.searchsorted(maxima, block_keys)))
        terms.append((maxima >> 8).astype(term_dtype))
        quantized_impacts.append(maxima.astype(np.uint8))
    return (
        arrays.lengths_to_offsets(np.concatenate(counts)),
        np.concatenate(terms),
        np.concatenate(quantized_impacts),
    )
