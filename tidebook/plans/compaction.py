"""Compact a store to keep file sizes efficient, regardless of batch size or table size."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

from tidebook.session import concurrently
from tidebook.sources.store import TablePart, Transaction

# Parts smaller than SMALL_PART_BYTES are merged once a partition has MERGE_AT of them. Larger parts are never merged.
MERGE_AT = 16
SMALL_PART_BYTES = 64 * 2**20
# Updating one key rewrites its whole bucket, so a table is rebucketed when its average bucket size exceeds this limit.
MAX_BUCKET_BYTES = 32 * 2**20


def compact(tx: Transaction) -> None:
    """Merge small parts and split oversized buckets in the tables modified by the transaction."""
    jobs = []
    for name in tx.changed_tables():
        managed_parts = [part for part in tx.parts[name] if part.size is not None]
        load_factor = sum(part.size for part in managed_parts) / (
            tx.buckets(name) * MAX_BUCKET_BYTES
        )
        if tx.spec(name).hashed_by and load_factor > 1:
            # Leave room for the table to double, so the total rewrite cost stays proportional to its growth.
            jobs.append(
                partial(tx.rehash, name, tx.buckets(name) * math.ceil(2 * load_factor))
            )
        elif parts_to_merge := _find_parts_to_merge(managed_parts):
            jobs.append(partial(_merge, tx, name, parts_to_merge))
    concurrently(tx.spark, *jobs)


def _find_parts_to_merge(parts: list[TablePart]) -> list[TablePart]:
    small_parts_by_partition = defaultdict(list)
    for part in parts:
        if part.size < SMALL_PART_BYTES:
            small_parts_by_partition[part.partition].append(part)
    return [
        part
        for group in small_parts_by_partition.values()
        if len(group) >= MERGE_AT
        for part in group
    ]


def _merge(tx: Transaction, name: str, parts: list[TablePart]) -> None:
    lower_bounds = {part.low for part in parts}
    upper_bounds = {part.high for part in parts}
    df = tx.scan(name, parts).hint(
        "rebalance", *filter(None, [tx.spec(name).partition_column])
    )
    tx.append(
        name,
        df,
        None if None in lower_bounds else min(lower_bounds),
        None if None in upper_bounds else max(upper_bounds),
    )
    tx.drop_parts(name, parts)
