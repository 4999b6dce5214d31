"""The ledger: the shared input to the four hourly rollups, shuffled once for all of them.

Each rollup key belongs to a single pair and hour. The ledger is sharded by day and pair, so each rollup
aggregates within shards, and its output is already clustered by day, the partition column of its table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, timestamp_seconds

from tidebook.analytics import flows
from tidebook.functions.times import DAY, HOUR, period_number
from tidebook.operators.joins import hot_key_salts, salt_count_sql, union_all
from tidebook.operators.shuffles import (
    SHARD_COLUMN,
    pack_columns,
    estimate_rows_per_task,
    sort_for_shuffle,
    unpack_columns,
)
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import CachingTables, Tables, with_hour

_NON_SWAP_FACTS = ("position_updates", "position_fees_collected", "fees_accumulated")


@contextmanager
def open_ledger(
    tables: Tables, checkpoint: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield ``flows.ledger_entries`` with ``hour`` and ``shard`` columns, cached until the ``with`` block exits.

    ``checkpoint`` writes the swap totals to storage and reads them back.
    """
    packed_tables = CachingTables(
        {name: pack_columns(tables[name]) for name in ("blocks", "pool_keys", "swaps")}
        | {
            name: sort_for_shuffle(pack_columns(tables[name]), POOL_KEY, "block_number")
            for name in _NON_SWAP_FACTS
        }
    )
    swap_totals = checkpoint(flows.swap_totals(packed_tables))
    entry_blocks = union_all(
        *(
            df.select("block_number")
            for df in (swap_totals, *(tables[name] for name in _NON_SWAP_FACTS))
        )
    )
    rows_per_day = (
        with_hour(entry_blocks, packed_tables)
        .groupBy(period_number("hour", DAY))
        .count()
        .collect()
    )
    entries = with_hour(flows.ledger_entries(packed_tables, swap_totals), packed_tables)
    ledger = unpack_columns(
        _assign_shards(entries, dict(rows_per_day), swap_totals)
    ).persist()
    try:
        ledger.count()
        yield ledger
    finally:
        ledger.unpersist()


def _assign_shards(
    entries: DataFrame, rows_per_day: dict[int | None, int], swap_totals: DataFrame
) -> DataFrame:
    """Repartition entries into shards, bin-packing small days and splitting large days by pair (hot pairs also by hour)."""
    spark = entries.sparkSession
    shard_capacity = estimate_rows_per_task(spark, sum(rows_per_day.values()))
    assignments = []
    num_shards = 0
    remaining_capacity = 0
    for day, row_count in sorted(
        (rows_per_day or {None: 1}).items(), key=lambda item: item[0] or 0
    ):
        num_splits = math.ceil(row_count / shard_capacity)
        if row_count > remaining_capacity:
            num_shards = num_shards + num_splits
            remaining_capacity = shard_capacity
        remaining_capacity -= row_count
        assignments.append(
            f"(bigint({'NULL' if day is None else day}), {num_shards - num_splits}, {num_splits})"
        )
    day_shards = spark.sql(
        f"VALUES {', '.join(assignments)} AS days(day, first_shard, pieces)"
    )
    hot_pair_salts = (
        hot_key_salts(swap_totals, PAIR_KEY)
        if max(rows_per_day.values(), default=0) > shard_capacity
        else {}
    )
    shard_offset_sql = f"pmod(hash({', '.join(PAIR_KEY)}, IF({salt_count_sql(PAIR_KEY, hot_pair_salts)} > 1, hour, NULL)), pieces)"
    return (
        entries.join(
            broadcast(day_shards), period_number("hour", DAY).eqNullSafe(col("day"))
        )
        .selectExpr(
            *entries.columns, f"first_shard + {shard_offset_sql} AS {SHARD_COLUMN}"
        )
        .withColumn("hour", period_number("hour", HOUR))
        .repartitionById(num_shards, SHARD_COLUMN)
        .withColumn("hour", timestamp_seconds(col("hour") * HOUR))
    )
