"""Vectorized word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tidebook.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    ranges,
    run_start_mask,
    unpack_bytes,
)

_WHITE_SPACE = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_LOWER_CASE = bytes(range(256)).lower()

# Lookup tables that map each byte to a class. A word is a run of bytes of the same class; class 0 is a separator.
SPLIT_ON_WHITESPACE = bytes(byte not in _WHITE_SPACE for byte in range(256))
SPLIT_ON_PUNCTUATION = bytes(byte in _WORD_BYTES for byte in range(256))
SPLIT_KEEP_PUNCTUATION = bytes(
    non_space + is_word
    for non_space, is_word in zip(SPLIT_ON_WHITESPACE, SPLIT_ON_PUNCTUATION)
)

# SplitMix64 constants.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_binaries(self.vocabulary)[self.codes]


def split_words(
    texts: pa.Array, class_table: bytes, lower_case: bool = True
) -> TokenizedTexts:
    """Split texts into words using a ``SPLIT_*`` table. Lowercasing is ASCII-only, and null texts yield no words."""
    data, text_offsets = unpack_bytes(texts)
    content = data.tobytes()
    byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
    is_boundary = np.empty(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    word_starts = boundaries[word_runs]

    separators = bytes(
        byte for byte, byte_class in enumerate(class_table) if not byte_class
    )
    word_bytes = np.frombuffer(
        content.translate(_LOWER_CASE if lower_case else None, separators), np.uint8
    )
    encoded = pack_bytes(
        word_bytes, lengths_to_offsets(boundaries[word_runs + 1] - word_starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_starts, text_offsets),
    )


def count_words(texts: pa.Array, class_table: bytes) -> np.ndarray:
    """Count the words in each text, using the same rules as :func:`split_words`."""
    data, text_offsets = unpack_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = run_start_mask(byte_classes)
    is_boundary[text_offsets[text_offsets < len(byte_classes)]] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(is_boundary & (byte_classes > 0)), text_offsets)
    )


def hash_binaries(binaries: pa.Array) -> np.ndarray:
    values = binaries.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _FIRST_MIX
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _SECOND_MIX
    return hashes ^ (hashes >> np.uint64(31))


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each row's ``shingle_size``-word shingles, in order, along with the row offsets.

    A shorter, non-empty row yields one shingle, hashed as if ``shingle_size`` were the row's length.
    """
    pad_width = shingle_size - 1
    lengths = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_width), 0)
    combined = padded[pad_width:].copy()
    for position in reversed(range(pad_width)):
        combined *= _STEP
        combined += padded[position : position + len(combined)]
    counts = np.maximum(lengths - pad_width, np.minimum(lengths, 1))
    return mix_hashes(
        combined[ranges(offsets[:-1] + pad_width * np.arange(len(lengths)), counts)]
    ), lengths_to_offsets(counts)
