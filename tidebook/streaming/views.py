"""Materialized views that the indexer derives from the chain and keeps in sync with it, including across reorgs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from tidebook.analytics.rollups import hourly_volume_by_token
from tidebook.analytics.ticks import tick_sums
from tidebook.config import ZERO_ADDRESS, IndexerConfig
from tidebook.functions.times import HOUR
from tidebook.operators.joins import union_all
from tidebook.operators.shuffles import pack_columns, unpack_columns
from tidebook.plans.analytical import refresh_analytical
from tidebook.plans.ingestion import SETTLED_BELOW_KEY, ChainChange
from tidebook.plans.operational import (
    ALL_SNAPSHOT_INPUTS,
    refresh_operational,
    compact_settled_events,
)
from tidebook.session import concurrently
from tidebook.sources.schemas import POSITION_TOKEN_KEY, TABLES
from tidebook.sources.store import Transaction, Version

logger = logging.getLogger(__name__)


class MaterializedView(ABC):
    """Base class for views derived from the chain. A view is written in the same transaction as the batch.

    Views run concurrently, so only a view with ``may_lag`` set can read another's output, and only in :meth:`flush`.
    """

    # If true, the view is flushed in its own transaction, concurrently with later batches, and a failure does not
    # stop indexing. Its flush and update methods must not write the same table or property.
    may_lag = False

    @abstractmethod
    def rebuild(self, tx: Transaction) -> None:
        """Rebuild the view. Called on first startup, and whenever the view has missed changes to the chain."""

    @abstractmethod
    def update(self, tx: Transaction, change: ChainChange) -> None:
        """Update the view incrementally. Called after each batch that made changes."""

    def repair(self, tx: Transaction) -> None:
        """Repair the view on startups that skip :meth:`rebuild`. Should write nothing if the view is consistent."""

    def is_due(self, version: Version, change: ChainChange) -> bool:
        """Return whether to :meth:`flush` with this batch rather than at the end of the run."""
        return False

    def flush(self, tx: Transaction) -> None:
        """Run any work deferred by :meth:`rebuild` and :meth:`update`."""

    def describe_flush(self, version: Version) -> dict[str, Any] | None:
        """Return ``step`` and any other run log columns for a flush of ``version``, or ``None`` to log no entry."""
        return None


def _sum_by_key(table_name: str, partial_sums: DataFrame) -> DataFrame:
    """Sum an aggregate table's value columns by its key, dropping keys whose sums are all zero."""
    key_columns = TABLES[table_name].key
    value_columns = [
        column for column in TABLES[table_name].columns if column not in key_columns
    ]
    totals = (
        pack_columns(partial_sums)
        .groupBy(*key_columns)
        .agg(*(F.sum(column).alias(column) for column in value_columns))
    )
    return unpack_columns(
        totals.where(" OR ".join(f"{column} != 0" for column in value_columns))
    )


class TickLiquidity(MaterializedView):
    """Maintains ``tick_liquidity``: net and total liquidity by pool and tick, for ticks where either is nonzero.

    Each batch reads and overwrites only the buckets containing the affected ticks.
    """

    TABLE = "tick_liquidity"
    ROUTES = ("position_updates",)

    def rebuild(self, tx: Transaction) -> None:
        tx.replace(self.TABLE, tick_sums(tx["position_updates"]))

    def repair(self, tx: Transaction) -> None:
        rebuilt = tx.set_aside("tick_sums", tick_sums(tx["position_updates"]))
        stored = tx[self.TABLE]
        if not rebuilt.exceptAll(stored).union(stored.exceptAll(rebuilt)).isEmpty():
            logger.warning(
                "%s did not match the position updates and has been replaced",
                self.TABLE,
            )
            tx.replace(self.TABLE, rebuilt)

    def update(self, tx: Transaction, change: ChainChange) -> None:
        if change.tables.isdisjoint(self.ROUTES):
            return
        retractions = change.removed("position_updates").withColumn(
            "liquidity_delta", expr("0 - liquidity_delta")
        )
        deltas = tx.set_aside(
            "tick_sums",
            tick_sums(union_all(change.added("position_updates"), retractions)),
        )
        buckets = tx.partitions_of(self.TABLE, deltas)
        partial_sums = union_all(tx.read_partitions(self.TABLE, buckets), deltas)
        tx.overwrite(self.TABLE, buckets, _sum_by_key(self.TABLE, partial_sums))


class HourlyVolume(MaterializedView):
    """Maintains ``live_hourly_volume``: the volume rollup, updated every batch instead of every refresh period.

    Each batch reads and writes only the hours from its earliest changed block onward.
    """

    TABLE = "live_hourly_volume"
    ROUTES = ("swaps", "fees_accumulated")

    def rebuild(self, tx: Transaction) -> None:
        tx.replace(self.TABLE, hourly_volume_by_token(tx))

    def update(self, tx: Transaction, change: ChainChange) -> None:
        def compute_volume(get_rows: Callable[[str], DataFrame]) -> DataFrame:
            events = {name: get_rows(name) for name in ("blocks", *self.ROUTES)}
            return hourly_volume_by_token({**events, "pool_keys": tx["pool_keys"]})

        if change.tables.isdisjoint(self.ROUTES) or change.changed_since is None:
            return
        start_hour = change.changed_since - change.changed_since % HOUR
        negated = {name: 0 - col(name) for name in ("volume", "fees", "swap_count")}
        partial_sums = (
            tx.read(self.TABLE, start_hour),
            compute_volume(change.added),
            compute_volume(change.removed).withColumns(negated),
        )
        tx.replace_from(
            self.TABLE, start_hour, _sum_by_key(self.TABLE, union_all(*partial_sums))
        )


class PositionOwners(MaterializedView):
    """Maintains ``position_owners``: the current holder of every position token.

    Burned tokens move to ``burned_positions``, since their IDs can be minted again. Each batch reads the buckets
    of the affected tokens, and scans the transfer history only to restore the holder after an orphaned transfer.
    """

    ROUTES = ("position_transfers",)

    def rebuild(self, tx: Transaction) -> None:
        tokens = tx.set_aside(
            "position_tokens", self._combine(self._as_owners(tx["position_transfers"]))
        )
        is_burned = col("holder") == ZERO_ADDRESS
        concurrently(
            tx.spark,
            lambda: tx.replace("position_owners", tokens.where(~is_burned)),
            lambda: tx.replace("burned_positions", tokens.where(is_burned)),
        )

    def update(self, tx: Transaction, change: ChainChange) -> None:
        if change.tables.isdisjoint(self.ROUTES):
            return
        join_keys = list(POSITION_TOKEN_KEY)
        added = change.added("position_transfers")
        removed = change.removed("position_transfers")
        affected_keys = union_all(added, removed).select(*join_keys).distinct()
        tables = ("position_owners", "burned_positions")
        existing = union_all(
            *(
                tx.read_partitions(name, tx.partitions_of(name, affected_keys))
                for name in tables
            )
        )
        sources = [
            self._as_owners(added),
            existing.join(added, join_keys, "left_semi").join(
                removed, join_keys, "left_anti"
            ),
        ]
        if not removed.isEmpty():
            prior_transfers = tx["position_transfers"].where(
                col("block_number") < change.cut
            )
            sources.append(
                self._as_owners(prior_transfers.join(removed, join_keys, "left_semi"))
            )
        tokens = tx.set_aside("position_tokens", self._combine(*sources))
        is_burned = col("holder") == ZERO_ADDRESS
        concurrently(
            tx.spark,
            lambda: tx.replace_keys(
                "position_owners", affected_keys, tokens.where(~is_burned)
            ),
            lambda: tx.replace_keys(
                "burned_positions", affected_keys, tokens.where(is_burned)
            ),
        )

    @staticmethod
    def _as_owners(transfers: DataFrame) -> DataFrame:
        return transfers.selectExpr(
            *POSITION_TOKEN_KEY,
            "to_address AS holder",
            "event_id AS last_event_id",
            "1L AS transfer_count",
        )

    @staticmethod
    def _combine(*owners: DataFrame) -> DataFrame:
        return (
            union_all(*owners)
            .groupBy(*POSITION_TOKEN_KEY)
            .agg(
                max_by("holder", "last_event_id").alias("holder"),
                F.max("last_event_id").alias("last_event_id"),
                F.sum("transfer_count").alias("transfer_count"),
            )
        )


class OperationalSnapshots(MaterializedView):
    """Refreshes the four operational snapshots at the chain head and after deletions, but not during a backfill.

    A batch that changes none of their inputs, such as an empty block, rewrites nothing.
    """

    # Property tracking changes since the last refresh: the changed inputs, the lowest changed block (null for all),
    # the inputs that may have had rows deleted, and the sequence number of the first applied message (null for any).
    STALE = "operational/changes"

    def __init__(self, config: IndexerConfig) -> None:
        self.margin = config.usual_reorg_depth

    def rebuild(self, tx: Transaction) -> None:
        tx.properties[self.STALE] = [sorted(ALL_SNAPSHOT_INPUTS), None, [], None]

    def update(self, tx: Transaction, change: ChainChange) -> None:
        if change.tables.isdisjoint(ALL_SNAPSHOT_INPUTS):
            return
        changed_tables, start_block, tables_with_deletes, first_seq = tx.properties.get(
            self.STALE, [[], change.cut, [], change.first_seq]
        )
        tx.properties[self.STALE] = [
            sorted(ALL_SNAPSHOT_INPUTS & change.tables.union(changed_tables)),
            start_block and min(start_block, change.cut),
            sorted(ALL_SNAPSHOT_INPUTS & change.shortened.union(tables_with_deletes)),
            None if first_seq is None else min(first_seq, change.first_seq),
        ]
        # Compacting settled events only benefits repeated refreshes, so defer it until the second refresh.
        if "pool_states" in tx and self.is_due(tx, change):
            boundary = change.cut - self.margin
            settled_below = tx.properties.get(SETTLED_BELOW_KEY)
            if settled_below is None or boundary - settled_below >= self.margin:
                compact_settled_events(tx, boundary)

    def is_due(self, version: Version, change: ChainChange) -> bool:
        return bool(change.at_head or change.reached_head or change.blocks_deleted)

    def flush(self, tx: Transaction) -> None:
        if pending_changes := tx.properties.pop(self.STALE, None):
            refresh_operational(tx, *pending_changes)

    def describe_flush(self, version: Version) -> dict[str, Any] | None:
        return {"step": "operational"} if self.STALE in version.properties else None


class AnalyticalTables(MaterializedView):
    """Maintains the four rollups and three analytical snapshots.

    They are fully refreshed whenever the indexer reaches the chain head, then once per period with a lookback
    of two periods. The lookback is extended if older blocks have changed since the previous refresh.

    Batches and refreshes run concurrently, so they write separate properties. Batches enqueue sequentially numbered
    requests to recompute from a given hour, and each refresh records the last request ID it processed.
    """

    may_lag = True

    REQUESTS = "analytical/requests"
    HEAD_TIME = "analytical/head_time"
    SERVED = "analytical/served"
    REFRESHED_AT = "analytical/refreshed_at"
    _ALL_HOURS = -(2**62)

    def __init__(
        self, config: IndexerConfig, with_tick_liquidity: bool = False
    ) -> None:
        """Set ``with_tick_liquidity`` if :class:`TickLiquidity` is also enabled, so market depth can reuse its table."""
        self.period = config.refresh_seconds
        self.with_tick_liquidity = with_tick_liquidity

    def rebuild(self, tx: Transaction) -> None:
        self._request(tx, self._ALL_HOURS)

    def update(self, tx: Transaction, change: ChainChange) -> None:
        head_time = tx.properties[self.HEAD_TIME] = (
            change.head_time or tx.properties.get(self.HEAD_TIME, 0)
        )
        start_time = min({head_time - 2 * self.period, change.changed_since} - {None})
        self._request(
            tx,
            self._ALL_HOURS if change.reached_head else start_time - start_time % HOUR,
        )

    def is_due(self, version: Version, change: ChainChange) -> bool:
        if not change.at_head:
            return change.reached_head
        elapsed = change.head_time - version.properties.get(self.REFRESHED_AT, 0)
        return elapsed >= self.period or any(
            hour == self._ALL_HOURS for _, hour in self._open_requests(version)
        )

    def flush(self, tx: Transaction) -> None:
        if requests := self._open_requests(tx):
            start_hour = requests[0][1]
            ticks = tx["tick_liquidity"] if self.with_tick_liquidity else None
            refresh_analytical(
                tx, None if start_hour == self._ALL_HOURS else start_hour, ticks=ticks
            )
            tx.properties[self.SERVED] = requests[-1][0]
            tx.properties[self.REFRESHED_AT] = tx.properties.get(self.HEAD_TIME, 0)

    def describe_flush(self, version: Version) -> dict[str, Any] | None:
        requests = self._open_requests(version)
        return (
            {"step": "analytical", "since": max(requests[0][1], 0)}
            if requests
            else None
        )

    def _open_requests(self, version: Version) -> list[list[int]]:
        """Return pending refresh requests as ``[request_id, start_hour]`` pairs, ascending in both values."""
        last_processed_id = version.properties.get(self.SERVED, 0)
        return [
            request
            for request in version.properties.get(self.REQUESTS, [])
            if request[0] > last_processed_id
        ]

    def _request(self, tx: Transaction, start_hour: int) -> None:
        next_id = 1 + max(
            (request_id for request_id, _ in tx.properties.get(self.REQUESTS, [])),
            default=0,
        )
        earlier_requests = [
            request for request in self._open_requests(tx) if request[1] < start_hour
        ]
        tx.properties[self.REQUESTS] = [*earlier_requests, [next_id, start_hour]]
