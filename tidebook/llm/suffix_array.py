"""Find substrings shared by multiple token streams, using a suffix array over their concatenation."""

from __future__ import annotations

import numpy as np

from tidebook.llm.arrays import distinct, offsets_to_row_indices, run_start_mask


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of non-negative tokens by prefix doubling, sorting on the first ``depth`` tokens.

    Also returns the rank of each suffix. Suffixes with the same first ``depth`` tokens are adjacent and share a rank.
    """
    suffix_array, ranks = _sort_and_rank(tokens)
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        shifted_ranks = np.zeros_like(ranks)
        shifted_ranks[:-step] = ranks[step:] + 1
        suffix_array, ranks = _sort_and_rank(ranks * (len(ranks) + 1) + shifted_ranks)
        prefix_length += step
    return suffix_array, ranks


def count_sharing_streams(
    tokens: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """For each token, return the maximum number of streams sharing a ``min_length`` substring that covers it.

    The count is 1 if no such substring is shared. Every longer repeat is a union of repeats of that length.
    Repeats within a single stream are not counted.
    """
    n_streams = len(offsets) - 1
    # End each stream with a unique sentinel token so that no repeat crosses a stream boundary.
    text = np.insert(
        tokens.astype(np.int64) + n_streams, offsets[1:], np.arange(n_streams)
    )
    suffix_array, ranks = build_suffix_array(text, min_length)
    stream_ids = offsets_to_row_indices(offsets + np.arange(n_streams + 1))
    interval_ids = (
        distinct(ranks[suffix_array] * n_streams + stream_ids[suffix_array])
        // n_streams
    )
    counts_by_start = np.bincount(interval_ids)[ranks]

    max_counts = counts_by_start.copy()
    for shift in range(1, min_length):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts[text >= n_streams]


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return order, ranks
