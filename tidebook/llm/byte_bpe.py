"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. A word can
therefore be encoded by encoding each half and joining the results, re-encoding only around the boundary.

This is correct because BPE is local: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of that pair's bytes. (If any merge crossed the boundary between two adjacent
tokens, the first such merge would also occur for that pair in isolation.) The property already holds within
each half and within the re-encoded window, so only the two pairs at the window's edges need checking.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from tidebook.llm.arrays import lengths_to_offsets, pack_lists, slice_by_size
from tidebook.llm.columns import map_texts, expand_struct
from tidebook.llm.pieces import SPLIT_PATTERN, PieceEncoder
from tidebook.llm.workers import with_memory_cleanup

Tokens = tuple[int, ...]

_SLICE_BYTES = 2**20
# At about 170 bytes per entry, a full cache uses 22 MB.
_MAX_CACHE_ENTRIES = 2**17
_MAX_CACHED_PIECE_BYTES = 32
_RUN_BYTES = 64


def encode(documents: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` with a ``.tiktoken`` ranks file, without special tokens.

    Null or empty text produces no ids. Ties between merges are resolved leftmost first. Letters and numbers
    are classified using the Unicode version of the ``tokenizers`` library. Does not trigger a shuffle.
    """
    return documents.withColumn(
        "token_ids", _apply_codec(documents, ranks_file, TreeCodec.encode, "array<int>")
    )


def round_trip(documents: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, adding both ``token_ids`` and ``decoded``."""

    def encode_and_decode(codec: TreeCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    result_struct = _apply_codec(
        documents, ranks_file, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return expand_struct(documents, result_struct)


def decode(encoded: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to bytes. Nulls decode to empty bytes; unknown ids raise an error."""
    codec_factory = _make_codec_factory(encoded, ranks_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_factory()
        for ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy(), _SLICE_BYTES // 4
            ):
                yield codec.decode(ids[row_slice])

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_cleanup(decode_batches)(batches)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def read_ranks(ranks_file: Path | str) -> dict[bytes, int]:
    return _parse_ranks(Path(ranks_file).read_bytes())


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _make_codec_factory(
    df: DataFrame, ranks_file: Path | str
) -> Callable[[], TreeCodec]:
    """Broadcast the ranks file and return a codec factory.

    Workers retain only the raw file bytes. Each codec and its caches are freed when the task that created it ends.
    """
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )
    return lambda: TreeCodec(_parse_ranks(ranks_broadcast.value))


def _apply_codec(
    documents: DataFrame,
    ranks_file: Path | str,
    func: Callable[[TreeCodec, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    codec_factory = _make_codec_factory(documents, ranks_file)
    return map_texts(
        "text", lambda: partial(func, codec_factory()), result_type, _SLICE_BYTES
    )


class TreeCodec:
    """BPE encoder and decoder. ``ranks`` must include every single byte, and a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        word_encoder = WordEncoder(ranks)
        self._leaves = pa.array(word_encoder.token_bytes, pa.binary())
        self._pieces = PieceEncoder(partial(map, word_encoder.encode_piece))

    def encode(self, texts: pa.Array) -> pa.Array:
        return pack_lists(*self._pieces.encode(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode by tree reduction, concatenating each text's nodes pairwise until only the root remains."""
        flat_ids = pc.list_flatten(ids)
        leaves = self._leaves.take(flat_ids)
        if leaves.null_count > flat_ids.null_count:
            raise IndexError("an id is not in the vocabulary")
        nodes = leaves.fill_null(b"")
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        while (counts != 1).any():
            parent_counts = np.maximum((counts + 1) // 2, 1)
            child_counts = np.full(parent_counts.sum(), 2)
            child_counts[np.cumsum(parent_counts) - 1] = counts - 2 * (
                parent_counts - 1
            )
            nodes = pc.binary_join(
                pack_lists(nodes, lengths_to_offsets(child_counts)), b""
            )
            counts = parent_counts
        return nodes


class WordEncoder:
    """Encodes words by tree reduction, with a bounded cache of small subtrees and windows."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = 4) -> None:
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self.token_bytes: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._mask_unassigned = normalizers.Replace(Regex(r"\p{Cn}"), "?").normalize_str
        self._remembered: dict[bytes | Tokens, Tokens] = {}

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding its halves and joining them."""
        if len(data) <= self._leaf_bytes:
            return self._merge(data)
        encode_half = (
            self._subtree if len(data) <= _MAX_CACHED_PIECE_BYTES else self.reduce
        )
        # Split long runs of one character on a token boundary, or every join would have to realign an entire half.
        middle = len(data) // (2 * _RUN_BYTES) * _RUN_BYTES or len(data) // 2
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings (the monoid product) by re-encoding a window around their boundary.

        Each side of the window doubles until the token pair at that edge is unchanged by re-encoding.
        """
        left_width = right_width = 1
        while True:
            prefix = left[:-left_width]
            suffix = right[right_width:]
            reencode = (
                self._short_window if left_width + right_width <= 4 else self._reencode
            )
            window = reencode(left[-left_width:] + right[:right_width])
            if prefix and not self._stay_apart(prefix[-1], window[0]):
                left_width *= 2
            elif suffix and not self._stay_apart(window[-1], suffix[0]):
                right_width *= 2
            else:
                return prefix + window + suffix

    def _stay_apart(self, *pair: int) -> bool:
        return self._short_window(pair) == pair

    def _subtree(self, data: bytes) -> Tokens:
        return self._remembered.get(data) or self._remember(data, self.reduce(data))

    def _short_window(self, tokens: Tokens) -> Tokens:
        return self._remembered.get(tokens) or self._remember(
            tokens, self._reencode(tokens)
        )

    def _remember(self, cache_key: bytes | Tokens, tokens: Tokens) -> Tokens:
        if len(self._remembered) >= _MAX_CACHE_ENTRIES:
            self._remembered.clear()
        self._remembered[cache_key] = tokens
        return tokens

    def _reencode(self, tokens: Tokens) -> Tokens:
        return self._merge(b"".join([self.token_bytes[token] for token in tokens]))

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self._pattern.findall(text)
        # The regex package recognizes newer Unicode letters that tokenizer libraries treat as symbols.
        masked = self._mask_unassigned(text.encode(errors="replace").decode())
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode_piece(self, piece: bytes) -> list[int]:
        ids: list[int] = []
        for match in self._split(piece.decode("utf-8", "surrogateescape")):
            word = match.encode("utf-8", "surrogateescape")
            # An in-vocabulary word maps directly to its token, even if no merge sequence produces it.
            ids += (self._ranks[word],) if word in self._ranks else self.reduce(word)
        return ids

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: merge the lowest-ranked adjacent pair until no pair has a rank."""
        size, get_rank = len(data), self._ranks.get
        # Linked list: the token starting at offset i ends at ends[i], which is 0 once merged into its predecessor.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if not (middle := ends[start]) or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return tuple(
            [
                self._ranks[data[start : ends[start]]]
                for start in range(size)
                if ends[start]
            ]
        )
