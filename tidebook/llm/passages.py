"""Count how many of a host's pages contain each passage, without shuffling those pages to one task.

A passage is a fixed-width token window (shingle). One starts at every token, so repeats are covered end to end.
A host's groups first exchange fingerprint prefixes, which take about two bytes each. A passage can only occur in
two groups if its prefix does, so full 64-bit fingerprints are exchanged only for matching prefixes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from tidebook.llm.arrays import distinct, ranges
from tidebook.llm.tallies import (
    MIN_KEY_BITS,
    KEY_COUNTS_SCHEMA,
    exchange_key_counts,
    bucket_key_counts,
    read_exchange_results,
)
from tidebook.llm.words import hash_shingles


class Passages(NamedTuple):
    """Fingerprinted passages. Passage ``i`` starts at token ``starts[i]``, stream ``s`` at passage ``offsets[s]``."""

    fingerprints: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def list_passages(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Passages:
    """Return every window of ``width`` tokens that lies within a single stream."""
    fingerprints, shingle_offsets = hash_shingles(hashes, offsets, width)
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = ranges(offsets[:-1], counts)
    return Passages(
        fingerprints[ranges(shingle_offsets[:-1], counts)],
        starts,
        np.searchsorted(starts, offsets),
    )


def find_shared_passages(
    groups: GroupedData, get_passages: Callable[[pa.Table], Passages]
) -> GroupedData:
    """Find each group's passages that also occur in another group, with their host-wide stream counts.

    ``groups`` must be grouped by ``host`` and ``group``, with the host's group count in the ``groups`` column. Each
    stream must belong to only one group. The result is consumed by :func:`count_cross_group_sharing`.
    """

    def emit_prefixes(group: pa.Table) -> pa.Table:
        bits = _prefix_bits(group)
        keys = distinct(get_passages(group).fingerprints >> np.uint64(64 - bits))
        return bucket_key_counts(
            group, keys, np.zeros_like(keys), np.arange(len(keys)), bits
        )

    def emit_candidates(group: pa.Table, shared_prefixes: pa.Table) -> pa.Table:
        fingerprints, _, offsets = get_passages(group)
        distinct_per_stream = (
            distinct(fingerprints[start:stop]) for start, stop in pairwise(offsets)
        )
        keys, counts = np.unique(
            np.concatenate([fingerprints[:0], *distinct_per_stream]), return_counts=True
        )
        match_indices, _ = _lookup_counts(
            keys >> np.uint64(64 - _prefix_bits(group)), shared_prefixes
        )
        return bucket_key_counts(
            group, keys[match_indices], counts[match_indices], match_indices, 64
        )

    shared_prefixes = exchange_key_counts(
        groups.applyInArrow(emit_prefixes, KEY_COUNTS_SCHEMA), min_groups=2
    )
    return exchange_key_counts(
        groups.cogroup(shared_prefixes).applyInArrow(
            emit_candidates, KEY_COUNTS_SCHEMA
        ),
        min_groups=2,
    )


def count_cross_group_sharing(
    hashes: np.ndarray, offsets: np.ndarray, width: int, shared_passages: pa.Table
) -> np.ndarray:
    """For each token in a group, return the highest stream count of the shared passages covering it, or 1 if none."""
    passages = list_passages(hashes, offsets, width)
    max_counts = np.ones(len(hashes), np.int64)
    match_indices, counts = _lookup_counts(passages.fingerprints, shared_passages)
    for window_offset in range(width):
        token_indices = passages.starts[match_indices] + window_offset
        max_counts[token_indices] = np.maximum(max_counts[token_indices], counts)
    return max_counts


def _prefix_bits(group: pa.Table) -> int:
    """Return the prefix length, adding a bit each time the group count doubles to keep the collision rate stable."""
    return MIN_KEY_BITS + group["groups"][0].as_py().bit_length()


def _lookup_counts(
    keys: np.ndarray, exchange_results: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and counts of matched keys. The results identify a key by its rank among distinct ``keys``."""
    ranks, counts = read_exchange_results(exchange_results)
    if not len(ranks):
        return ranks, counts
    result_keys = distinct(keys)[ranks]
    positions = np.searchsorted(result_keys[:-1], keys)
    match_indices = np.flatnonzero(result_keys[positions] == keys)
    return match_indices, counts[positions[match_indices]]
