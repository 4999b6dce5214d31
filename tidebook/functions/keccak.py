"""Vectorised Keccak-256 over Arrow batches, used to compute on-chain pool IDs.

Spark provides SHA-2 but not Keccak, and ``hashlib``'s SHA3-256 uses different padding. The permutation
follows FIPS 202, with each of the 25 lanes stored as one array across all messages in a batch.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_RATE = 136
_ROUNDS = 24

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rotate(lanes: np.ndarray, bits: int) -> np.ndarray:
    return (lanes << np.uint64(bits)) | (lanes >> np.uint64(64 - bits))


def _permute(state: np.ndarray) -> np.ndarray:
    """Apply Keccak-f[1600] to lanes indexed by ``[y, x, message]``."""
    lfsr = 1
    for _ in range(_ROUNDS):
        parity = np.bitwise_xor.reduce(state, axis=0)
        state = state ^ (
            np.roll(parity, 1, axis=0) ^ _rotate(np.roll(parity, -1, axis=0), 1)
        )

        permuted = state.copy()
        x, y = 1, 0
        for step in range(1, 25):
            lane = state[y, x]
            x, y = y, (2 * x + 3 * y) % 5
            permuted[y, x] = _rotate(lane, step * (step + 1) // 2 % 64)

        state = permuted ^ (
            ~np.roll(permuted, -1, axis=1) & np.roll(permuted, -2, axis=1)
        )

        for bit in range(7):
            state[0, 0] ^= np.uint64((lfsr & 1) << (2**bit - 1))
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return state


def sponge_hash(messages: list[bytes], suffix: int) -> pa.Array:
    """Return the 32-byte digest of each message, using ``suffix`` as the first padding byte."""
    lengths = np.array([len(message) for message in messages], dtype=np.int64)
    row_indices = np.arange(len(messages))
    last_blocks = lengths // _RATE
    width = _RATE * (last_blocks.max(initial=0) + 1)
    buffer = bytearray().join(message.ljust(width, b"\0") for message in messages)
    padded = np.frombuffer(buffer, dtype=np.uint8).reshape(len(messages), width)
    padded[row_indices, lengths] ^= suffix
    padded[row_indices, _RATE * (last_blocks + 1) - 1] ^= 0x80

    lanes = np.zeros((25, len(messages)), np.uint64)
    for block_index, block in enumerate(np.split(padded.view("<u8").T, width // _RATE)):
        absorbed = lanes.copy()
        absorbed[: _RATE // 8] ^= block
        permuted = _permute(absorbed.reshape(5, 5, len(messages))).reshape(lanes.shape)
        lanes = np.where(block_index <= last_blocks, permuted, lanes)
    digests = pa.py_buffer(lanes[:4].T.astype("<u8").tobytes())
    return pa.Array.from_buffers(pa.binary(32), len(messages), [None, digests]).cast(
        pa.binary()
    )


def hash_batch(messages: pa.Array) -> pa.Array:
    return sponge_hash(messages.to_pylist(), suffix=0x01)


def keccak256(message: Column) -> Column:
    """Return the 32-byte Keccak-256 digest of a binary column. Values must be short and non-null."""
    return arrow_udf(hash_batch, "binary")(message)
