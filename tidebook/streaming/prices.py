"""Hourly prices maintained incrementally from a stream of swaps.

Prices need chained aggregations, which Spark cannot stream without a watermark, but late swaps must not be dropped.
Each batch therefore appends per-block partial sums, and the affected hours are recomputed from all their partial sums.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidebook.analytics.rollups import block_pair_deltas, prices_from_block_deltas
from tidebook.sources.schemas import PAIR_KEY
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import Tables
from tidebook.streaming.swaps import process_swap_stream


def track_hourly_prices(
    swaps: DataFrame, chain: Tables, store: Store, interval: timedelta | None = None
) -> None:
    """Maintain ``hourly_price_data``, even if a block's swaps span batches. ``chain`` provides pools and blocks.

    Each batch reads and overwrites only the date partitions affected by its swaps.
    """
    key_columns = [*PAIR_KEY, "hour"]
    deltas_table = "block_pair_deltas"

    def process_batch(tx: Transaction, batch: Tables) -> None:
        staged = tx.stage(
            deltas_table,
            block_pair_deltas(batch).withColumn("batch_id", lit(store.version)),
        )
        tx.append(deltas_table, staged)
        affected_keys = staged.rows.select(*key_columns).distinct()
        block_totals = (
            tx.read_partitions(deltas_table, {part.partition for part in staged.parts})
            .join(affected_keys, key_columns, "left_semi")
            .groupBy(*key_columns, "block_number")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("delta0", "delta1", "swap_count")
                )
            )
        )
        # A late swap can net its block's deltas to zero, which may remove the hour's only price.
        tx.replace_keys(
            "hourly_price_data", affected_keys, prices_from_block_deltas(block_totals)
        )

    process_swap_stream(
        swaps,
        chain,
        store,
        "hourly_prices",
        process_batch,
        interval,
        needs=("blocks", "pool_keys"),
    )
