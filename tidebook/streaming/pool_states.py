"""Pool states maintained from a possibly out-of-order stream of swaps, initializations and position updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tidebook.analytics.pools import compute_pool_states, compact_state_events
from tidebook.operators.joins import union_all
from tidebook.session import concurrently
from tidebook.sources.schemas import POOL_KEY
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import join_by_pool
from tidebook.streaming import runner


def _update_pool_states(tx: Transaction, batch: DataFrame, batch_id: int) -> None:
    new_events = tx.set_aside("state_events", batch)
    affected_pools = new_events.select(POOL_KEY).distinct()
    partition_events = tx.read_partitions(
        "pool_state_events", tx.partitions_of("pool_state_events", affected_pools)
    )
    existing_events = join_by_pool(partition_events, affected_pools, "left_semi")
    compacted = tx.set_aside(
        "state_events", compact_state_events(union_all(existing_events, new_events))
    )
    concurrently(
        tx.spark,
        lambda: tx.replace_keys("pool_state_events", affected_pools, compacted),
        lambda: tx.replace_keys(
            "live_pool_states",
            affected_pools,
            compute_pool_states(compacted, compacted),
        ),
    )


def track_pool_states(
    events: DataFrame, store: Store, interval: timedelta | None = None
) -> None:
    """Maintain ``live_pool_states`` from a stream with the schema of ``analytics.pools.state_events``.

    Only events that could still affect a pool's state, allowing for late data, are retained between batches.
    """
    runner.run(events, store, _update_pool_states, "pool_states", interval)
