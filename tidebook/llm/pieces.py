"""Cached tokenization that encodes each distinct word only once.

Byte-level BPE encodes each match of its split pattern independently. A text can therefore be split at any
guaranteed match boundary, and concatenating the token ids of the pieces gives the token ids of the text.
"""

from __future__ import annotations

import gc
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tidebook.llm.arrays import pack_bytes, unpack_bytes
from tidebook.llm.words import hash_binaries

Encoder = TypeVar("Encoder")

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# An encoder clears its cache once the pieces and their token ids exceed this size (over a million words).
_CACHE_BYTES = 56 * 2**20
_CACHE_SLOTS = 2**22


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def broadcast_encoder(
    spark: SparkSession, vocabulary: Any, encoder_factory: Callable[[Any], Encoder]
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary and return a getter for tasks that lazily builds one encoder per Python worker.

    A worker retains the broadcast, and with it the encoder's cache, for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            # Encoders contain reference cycles, so a collection is needed to free the one from an earlier job.
            gc.collect()
            broadcast_state.value["encoder"] = encoder_factory(
                broadcast_state.value["vocabulary"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a ``SPLIT_PATTERN`` match regardless of the wider context.

    These are ASCII non-letters after an ASCII letter, and spaces next to a visible character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # No whitespace character starts with one of these bytes. Only the ASCII ones are complete characters.
    is_visible = (
        ((data > 0x20) & (data < 0x7F))
        | ((data > 0xC2) & (data < 0xE1))
        | (data > 0xE3)
    )
    is_space = data == 0x20
    is_split = np.zeros(len(data), bool)
    is_split[1:] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_visible[:-1] & is_space[1:]
    )
    is_split[:-1] |= is_space[:-1] & is_visible[1:]
    return is_split


class PieceEncoder:
    """Caching text encoder that only passes cache misses to ``encode_pieces``."""

    def __init__(
        self, encode_pieces: Callable[[list[bytes]], Iterable[Sequence[int]]]
    ) -> None:
        self._encode_pieces = encode_pieces
        self._forget()

    def encode(
        self, texts: pa.Array, no_split_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets. Texts flagged in ``no_split_mask`` are encoded as one piece."""
        data, text_offsets = unpack_bytes(texts)
        is_split = np.append(find_safe_split_points(data), True)
        if no_split_mask is not None and no_split_mask.any():
            is_split[:-1] &= ~np.repeat(no_split_mask, np.diff(text_offsets))
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = pack_bytes(data, split_points).dictionary_encode()
        cache_indices = self._look_up(pieces.dictionary)
        packed_ids, byte_offsets = unpack_bytes(
            self._ids.take(cache_indices).take(pieces.indices)
        )
        return (
            packed_ids.view(np.int32),
            byte_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses.

        A hash slot points to its most recent entry, which after a collision may belong to a different piece.
        """
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        slots = hash_binaries(pieces) % np.uint64(_CACHE_SLOTS)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(cache_indices), pieces))
        new_pieces = pieces.take(misses)
        encoded = self._encode_pieces(
            new_pieces.to_numpy(zero_copy_only=False).tolist()
        )
        packed_ids = pa.array(
            [array("i", token_ids).tobytes() for token_ids in encoded],
            pa.large_binary(),
        )
        cache_indices[misses] = self._slots[slots[misses]] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), pa.concat_arrays([self._ids, packed_ids])
        return cache_indices

    def _forget(self) -> None:
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._pieces = self._ids = pa.array([b""], pa.large_binary())
