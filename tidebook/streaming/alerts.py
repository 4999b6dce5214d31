"""Price alerts from a stateful streaming aggregation over one-hour sliding windows.

There is no watermark, so late swaps are never dropped. Each micro-batch emits only the windows it updated, and
only those that trigger an alert are upserted into the store, overwriting their date partitions.

A swap whose block is not stored yet has no timestamp. It is buffered and re-enters the stream once the block arrives.
"""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, isnull, when

from tidebook.analytics.market import priced_swaps
from tidebook.sources.files import Folder
from tidebook.sources.schemas import POOL_KEY, TABLES
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import Tables, reopen_tables, with_block_time
from tidebook.streaming import runner

# A price move of about two percent.
ALERT_THRESHOLD_TICKS = 20_000

_ALERTS_TABLE = "price_alerts"
_PENDING_SWAPS_TABLE = "swaps_waiting_for_price_alerts"
_PENDING_KEY_COLUMNS = {"waiting_id": "event_id", "waiting_for": "block_number"}


def track_price_alerts(
    swaps: DataFrame,
    chain: Tables,
    store: Store,
    interval: timedelta | None = None,
    threshold_ticks: int = ALERT_THRESHOLD_TICKS,
) -> None:
    """Maintain ``price_alerts``: the one-hour windows in which a pool's tick range is at least ``threshold_ticks``.

    A running query sees only the blocks that ``chain`` had when it started, so it is restarted from its
    checkpoint every ``interval``. Without an interval, the job processes the available swaps and stops.
    """

    def process_batch(tx: Transaction, updated_windows: DataFrame, _: int) -> None:
        observation = Observation()
        alerts_and_pending = updated_windows.where(
            f"waiting_id IS NOT NULL OR bigint(high_tick) - low_tick >= {threshold_ticks}"
        )
        alerts_and_pending = tx.set_aside(
            "tick_ranges",
            alerts_and_pending.observe(
                observation, count("waiting_id").alias("waiting")
            ),
        )
        # A tick range can only widen, so alerts are never retracted.
        alerts = alerts_and_pending.where("waiting_id IS NULL")
        tx.replace_keys(
            _ALERTS_TABLE, alerts.select(*TABLES[_ALERTS_TABLE].key), alerts
        )
        if observation.get["waiting"]:
            renames = {**_PENDING_KEY_COLUMNS, "low_tick": "tick_after"}
            tx.append(
                _PENDING_SWAPS_TABLE,
                alerts_and_pending.where("waiting_id IS NOT NULL").withColumnsRenamed(
                    renames
                ),
            )

    while True:
        blocks = reopen_tables(chain)["blocks"].select("block_number", "block_time")
        swaps_with_time = (
            priced_swaps({"swaps": swaps})
            .select(*TABLES[_PENDING_SWAPS_TABLE].columns)
            .join(blocks, "block_number", "left")
        )
        stream = compute_tick_ranges(
            swaps_with_time.unionByName(_release_pending_swaps(store, blocks))
        )
        runner.run(stream, store, process_batch, _ALERTS_TABLE, is_stateful=True)
        if not interval:
            return
        time.sleep(interval.total_seconds())


def compute_tick_ranges(swaps: DataFrame) -> DataFrame:
    """Aggregate ticks per pool in one-hour windows sliding by 15 minutes. A swap with no time gets its own group."""
    quarter_hour = "floor(unix_seconds(block_time) / 900)"
    window_starts = expr(
        f"transform(sequence({quarter_hour} - 3, {quarter_hour}), quarter -> timestamp_seconds(900 * quarter))"
    )
    pending_keys = {
        name: when(isnull("block_time"), col(column))
        for name, column in _PENDING_KEY_COLUMNS.items()
    }
    return (
        swaps.withColumns(
            {"period_start": explode_outer(window_starts), **pending_keys}
        )
        .groupBy(POOL_KEY, "period_start", *pending_keys)
        .agg(
            F.min("tick_after").alias("low_tick"),
            F.max("tick_after").alias("high_tick"),
            expr(
                "bigint(max_by(tick_after, event_id)) - min_by(tick_after, event_id) AS net_ticks"
            ),
            count("*").alias("swap_count"),
        )
    )


def _release_pending_swaps(store: Store, blocks: DataFrame) -> DataFrame:
    """Release pending swaps whose block has arrived, and return the stream of released swaps.

    A crash between writing them and deleting them from the pending table writes them twice, so the stream deduplicates.
    """
    released_folder = Folder(
        store.spark, runner.get_checkpoint_path(store, f"{_ALERTS_TABLE}-released")
    )
    released_folder.create("")
    if (
        _PENDING_SWAPS_TABLE in store
        and not (
            ready_swaps := with_block_time(
                store[_PENDING_SWAPS_TABLE], {"blocks": blocks}
            )
        ).isEmpty()
    ):
        ready_swaps.write.mode("append").parquet(released_folder.root)
        with store.transaction() as tx:
            tx.replace(
                _PENDING_SWAPS_TABLE,
                tx[_PENDING_SWAPS_TABLE].join(blocks, "block_number", "left_anti"),
            )
    schema = f"{TABLES[_PENDING_SWAPS_TABLE].ddl}, block_time timestamp"
    return (
        store.spark.readStream.schema(schema)
        .parquet(released_folder.root)
        .dropDuplicates(["event_id"])
    )
