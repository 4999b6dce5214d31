"""Sum counts by key across the groups of a host. Keys and counts are packed for the shuffle, one key range per row."""

from __future__ import annotations

from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tidebook.llm.arrays import lengths_to_offsets, row_sums, run_offsets

KEY_COUNTS_SCHEMA = (
    "host long, group long, bucket long, keys binary, counts binary, names binary"
)
# Keys are bucketed by this many leading bits, so they must be at least this wide.
MIN_KEY_BITS = 22

# Each task aggregates roughly this many groups' worth of keys.
_GROUPS_PER_BUCKET = 4
_ROUTING_COLUMNS = ["host", "group", "bucket"]
_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(_ROUTING_COLUMNS, pa.int64())
    | dict.fromkeys(["keys", "counts", "names"], pa.binary())
)


def bucket_key_counts(
    group: pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    key_ids: np.ndarray,
    key_bits: int,
) -> pa.Table:
    """Range-partition a group's sorted ``key_bits``-bit keys and their counts into one packed row per bucket.

    ``group`` must have ``host``, ``group`` and ``groups`` columns. Exchange results identify keys by ``key_ids``
    (the ``names`` column), which must also be ascending. Small IDs take a fraction of the space of the keys.
    """
    host, group_id, n_groups = (
        group[name][0].as_py() for name in ("host", "group", "groups")
    )
    key_prefixes = (keys >> np.uint64(key_bits - MIN_KEY_BITS)).astype(np.int64)
    buckets = key_prefixes * -(-n_groups // _GROUPS_PER_BUCKET) >> MIN_KEY_BITS
    rows = [
        {
            "host": host,
            "group": group_id,
            "bucket": buckets[run.start],
            **_pack_counts(keys[run], counts[run], key_ids[run]),
        }
        for run in starmap(slice, pairwise(run_offsets(buckets)))
    ]
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def build_passthrough_bucket(group: pa.Table, values: np.ndarray) -> pa.Table:
    """Pack ``values`` into a negative bucket unique to the group, so that an unfiltered exchange returns them unchanged."""
    (host, group_id), indices = (
        group[name][0].as_py() for name in ("host", "group")
    ), np.arange(len(values))
    row = {
        "host": host,
        "group": group_id,
        "bucket": -1 - group_id,
        **_pack_counts(indices, values, indices),
    }
    return pa.Table.from_pylist([row], _ARROW_SCHEMA)


def exchange_key_counts(key_counts: DataFrame, min_groups: int) -> GroupedData:
    """For each group, return the IDs and total counts of its keys that occur in at least ``min_groups`` groups."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, counts, key_ids = (
            _unpack_column(bucket, column) for column in ("keys", "counts", "names")
        )
        order = np.argsort(np.concatenate(keys), kind="stable")
        key_offsets = run_offsets(np.concatenate(keys)[order])
        groups_per_key, totals = np.empty((2, len(order)), np.int64)
        groups_per_key[order] = np.repeat(np.diff(key_offsets), np.diff(key_offsets))
        totals[order] = np.repeat(
            row_sums(np.concatenate(counts)[order], key_offsets), np.diff(key_offsets)
        )

        results = []
        group_slices = starmap(
            slice, pairwise(lengths_to_offsets(list(map(len, keys))))
        )
        for routing_fields, group_key_ids, group_slice in zip(
            bucket.select(_ROUTING_COLUMNS).to_pylist(), key_ids, group_slices
        ):
            if (keep_mask := groups_per_key[group_slice] >= min_groups).any():
                results.append(
                    routing_fields
                    | _pack_counts(
                        group_key_ids[:0],
                        totals[group_slice][keep_mask],
                        group_key_ids[keep_mask],
                    )
                )
        return pa.Table.from_pylist(results, _ARROW_SCHEMA)

    return (
        key_counts.groupBy("host", "bucket")
        .applyInArrow(aggregate_bucket, KEY_COUNTS_SCHEMA)
        .groupBy("host", "group")
    )


def read_exchange_results(results: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a group's exchange results into ordered key IDs and their counts."""
    sorted_results = results.sort_by("bucket")
    columns = (
        [np.zeros(0, np.uint64), *_unpack_column(sorted_results, column)]
        for column in ("names", "counts")
    )
    key_ids, counts = (np.concatenate(column).astype(np.int64) for column in columns)
    return key_ids, counts


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, key_ids: np.ndarray
) -> dict[str, bytes]:
    keys, key_ids = (
        np.diff(sorted_values.astype(np.uint64), prepend=np.uint64(0))
        for sorted_values in (keys, key_ids)
    )
    return {
        "keys": _compress(keys),
        "counts": _compress(counts),
        "names": _compress(key_ids),
    }


def _unpack_column(key_counts: pa.Table, column: str) -> list[np.ndarray]:
    decompressed = map(_decompress, key_counts[column].to_pylist())
    return list(decompressed if column == "counts" else map(np.cumsum, decompressed))


def _compress(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that the leading zeros of small values take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    # Flush each plane as a separate block so that it gets entropy coding suited to its bytes.
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def _decompress(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(planes), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )
