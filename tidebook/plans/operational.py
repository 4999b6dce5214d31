"""Publish the four operational snapshots, which describe the current state of the exchange.

The snapshots are refreshed on nearly every batch, so a refresh must avoid scanning the full history.
Few old events can still affect them, so blocks that are unlikely to be reorganised are treated as *settled*
and compacted to those events. A refresh then reads the settled events and the blocks after them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from tidebook.analytics.oracle import oracle_pool_states
from tidebook.analytics.pools import pool_states
from tidebook.analytics.twamm import (
    future_sale_rate_deltas,
    last_executions,
    sale_rates,
    with_pool_activity,
)
from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.shuffles import (
    pack_columns,
    sort_for_shuffle,
    get_string_columns,
    unpack_columns,
)
from tidebook.plans.ingestion import SETTLED_BELOW_KEY
from tidebook.plans.validation import require_unique_keys
from tidebook.session import concurrently
from tidebook.sources.schemas import (
    OPERATIONAL_SNAPSHOTS,
    POOL_KEY,
    SETTLED_TABLE_NAMES,
    TABLES,
)
from tidebook.sources.store import Transaction, Version
from tidebook.sources.tables import Tables, join_by_pool

_STATE_EVENTS = ("swaps", "pool_initializations", "position_updates")
_ORDER_EVENTS = ("twamm_order_updates", "twamm_virtual_order_executions")
# The source tables of each snapshot.
SNAPSHOT_INPUTS = {
    "pool_states": {"pool_keys", *_STATE_EVENTS},
    "twamm_pool_states": {*_STATE_EVENTS, *_ORDER_EVENTS},
    "twamm_future_sale_rate_deltas": {*_ORDER_EVENTS},
    "oracle_pool_states": {"pool_keys", "oracle_snapshots"},
}
ALL_SNAPSHOT_INPUTS = frozenset().union(*SNAPSHOT_INPUTS.values())


def refresh_operational(
    tx: Transaction,
    changed_tables: Collection[str] = ALL_SNAPSHOT_INPUTS,
    start_block: int | None = None,
    tables_with_deletes: Collection[str] = (),
    first_seq: int | None = None,
) -> None:
    """Refresh the four snapshots from the same version of the event tables.

    Args:
        changed_tables: tables modified since the last refresh. Snapshots that do not depend on them are skipped.
        start_block: the lowest block that may have changed. Only pools with current or deleted events from this block on
            are recomputed and validated. Only their buckets are overwritten, and no others are read unless rows were deleted.
        tables_with_deletes: tables from which rows may have been deleted.
        first_seq: lower bound on the sequence numbers of messages that declared a pool since the last refresh.
    """
    events = _read_relevant_events(tx.frozen())
    written_dfs = {}
    stale_snapshots = [
        name
        for name in OPERATIONAL_SNAPSHOTS
        if SNAPSHOT_INPUTS[name].intersection(changed_tables)
    ]
    # Only snapshots with a `last_event_id` column can identify the pools whose events were deleted.
    eligible_snapshots = (
        name
        for name in stale_snapshots
        if "last_event_id" in TABLES[name].columns
        or SNAPSHOT_INPUTS[name].isdisjoint(tables_with_deletes)
    )
    incremental_snapshots = (
        []
        if start_block is None
        else [name for name in eligible_snapshots if name in tx]
    )
    if incremental_snapshots:
        new_pools = tx.read("pool_keys", first_seq).where(
            lit("pool_keys" in changed_tables)
        )
        affected_pools = tx.set_aside(
            "affected_pools",
            _find_affected_pools(tx, new_pools, start_block, tables_with_deletes),
        )

    def get_affected_keys(name: str) -> DataFrame:
        return affected_pools.where(col("snapshot") == name).select(POOL_KEY)

    def get_inputs(name: str, tables: Collection[str]) -> Tables:
        inputs = {table: events[table] for table in (*tables, "blocks")}
        tables_to_filter = (
            table
            for table in tables
            if name in incremental_snapshots and POOL_KEY in TABLES[table].columns
        )
        return inputs | {
            table: lookup_join(
                inputs[table], get_affected_keys(name), [POOL_KEY], "left_semi"
            )
            for table in tables_to_filter
        }

    def write_snapshot(name: str, df: DataFrame) -> None:
        if name in incremental_snapshots:
            written_dfs[name] = tx.replace_keys(
                name, get_affected_keys(name), df
            ).rows.join(get_affected_keys(name), POOL_KEY, "left_semi")
        else:
            tx.replace(name, df)
            written_dfs[name] = tx[name]

    def refresh_snapshot(name: str, query: Callable[[Tables], DataFrame]) -> None:
        if name in stale_snapshots:
            write_snapshot(name, query(get_inputs(name, SNAPSHOT_INPUTS[name])))

    if stale_snapshots:
        twamm_snapshot = "twamm_pool_states"
        rates, *_ = concurrently(
            tx.spark,
            lambda: (
                tx.set_aside(
                    "sale_rates", sale_rates(get_inputs(twamm_snapshot, _ORDER_EVENTS))
                )
                if twamm_snapshot in stale_snapshots
                else None
            ),
            partial(refresh_snapshot, "pool_states", _compute_pool_states),
            partial(
                refresh_snapshot,
                "twamm_future_sale_rate_deltas",
                future_sale_rate_deltas,
            ),
            partial(refresh_snapshot, "oracle_pool_states", oracle_pool_states),
        )
        if twamm_snapshot in stale_snapshots:
            states = (
                tx.read_keys("pool_states", get_affected_keys(twamm_snapshot))
                if twamm_snapshot in incremental_snapshots
                else tx["pool_states"]
            )
            write_snapshot(twamm_snapshot, with_pool_activity(rates, states))
        require_unique_keys(written_dfs, stale_snapshots)


def _compute_pool_states(tables: Tables) -> DataFrame:
    inputs = {
        name: pack_columns(tables[name]) for name in SNAPSHOT_INPUTS["pool_states"]
    }
    return unpack_columns(
        pool_states(
            inputs
            | {
                "position_updates": sort_for_shuffle(
                    inputs["position_updates"], POOL_KEY
                )
            }
        )
    )


def _find_affected_pools(
    tx: Transaction,
    new_pools: DataFrame,
    start_block: int,
    tables_with_deletes: Collection[str],
) -> DataFrame:
    """Return, per ``snapshot``, the pools that are new or have current or deleted events from ``start_block`` on."""

    def get_distinct_pools(*tables: DataFrame) -> DataFrame:
        return union_all(*(df.select(POOL_KEY) for df in tables)).distinct()

    def find_stale_rows(snapshot: str) -> DataFrame:
        candidates = (
            tx.scan(snapshot, [])
            if SNAPSHOT_INPUTS[snapshot].isdisjoint(tables_with_deletes)
            else tx[snapshot]
        )
        return candidates.where(
            col("last_event_id") >= min(start_block << 32, 2**63 - 1)
        )

    changed_pools = get_distinct_pools(
        new_pools,
        find_stale_rows("pool_states"),
        *(tx.read(name, start_block) for name in _STATE_EVENTS),
    )
    changed_twamm_pools = tx.read_keys("twamm_pool_states", changed_pools)
    order_event_pools = get_distinct_pools(
        *(tx.read(name, start_block) for name in _ORDER_EVENTS)
    )
    oracle_keys = (
        tx.read("oracle_snapshots", start_block)
        .selectExpr("emitter AS extension", "token AS token1")
        .distinct()
    )
    pools_by_snapshot = {
        "pool_states": changed_pools,
        "twamm_pool_states": get_distinct_pools(
            order_event_pools, find_stale_rows("twamm_pool_states"), changed_twamm_pools
        ),
        "twamm_future_sale_rate_deltas": order_event_pools,
        "oracle_pool_states": get_distinct_pools(
            new_pools, tx["pool_keys"].join(oracle_keys, oracle_keys.columns)
        ),
    }
    return union_all(
        *(
            df.withColumn("snapshot", lit(name))
            for name, df in pools_by_snapshot.items()
        )
    )


def compact_settled_events(tx: Transaction, below: int) -> None:
    """Compact the blocks before ``below`` to the events that can still affect a snapshot.

    If a reorganisation reaches the compacted blocks, the settled events are invalidated, and refreshes
    read the full history until the next call.
    """
    source_tables = (
        _read_relevant_events(tx.frozen())
        if below >= tx.properties.get(SETTLED_BELOW_KEY, below)
        else tx
    )
    history = {
        name: source_tables[name].where(col("block_number") < below)
        for name in SETTLED_TABLE_NAMES
    }

    def write_settled(name: str, df: DataFrame) -> DataFrame:
        tx.replace(SETTLED_TABLE_NAMES[name], df)
        return tx[SETTLED_TABLE_NAMES[name]]

    def compact_to_latest(
        name: str, key_columns: Sequence[str] = (POOL_KEY,), order_by: str = "event_id"
    ) -> DataFrame:
        return write_settled(
            name, _get_latest_records(history[name], key_columns, order_by)
        )

    def compact_swaps_and_updates() -> None:
        last_swaps = compact_to_latest("swaps").selectExpr(
            POOL_KEY, "event_id AS swap_id"
        )
        string_columns = get_string_columns(history["position_updates"])
        updates = join_by_pool(
            sort_for_shuffle(
                pack_columns(history["position_updates"], string_columns), POOL_KEY
            ),
            pack_columns(last_swaps),
            "left",
        )
        is_superseded = "(event_id < swap_id) IS TRUE"
        last_superseded = _get_latest_records(
            updates.where(is_superseded), [POOL_KEY], "event_id"
        )
        write_settled(
            "position_updates",
            unpack_columns(
                union_all(last_superseded, updates.where(f"NOT {is_superseded}")),
                string_columns,
            ),
        )

    def compact_executions_and_orders() -> None:
        executions = compact_to_latest("twamm_virtual_order_executions")
        blocks = write_settled(
            "blocks", history["blocks"].join(executions, "block_number", "left_semi")
        )
        latest_executions = last_executions(
            {"twamm_virtual_order_executions": executions, "blocks": blocks}
        )
        orders = join_by_pool(history["twamm_order_updates"], latest_executions, "left")
        write_settled(
            "twamm_order_updates",
            orders.where("(end_time <= execution_time) IS NOT TRUE"),
        )

    concurrently(
        tx.spark,
        compact_swaps_and_updates,
        compact_executions_and_orders,
        lambda: compact_to_latest("pool_initializations"),
        lambda: compact_to_latest(
            "oracle_snapshots", ("emitter", "token"), "snapshot_block_timestamp"
        ),
    )
    tx.properties[SETTLED_BELOW_KEY] = below


def _get_latest_records(
    df: DataFrame, key_columns: Sequence[str], order_by: str
) -> DataFrame:
    string_columns = get_string_columns(df)
    latest_records = (
        pack_columns(df, string_columns)
        .groupBy(*key_columns)
        .agg(max_by(struct(*df.columns), order_by).alias("row"))
    )
    return unpack_columns(latest_records.select("row.*"), string_columns)


def _read_relevant_events(version: Version) -> Tables:
    if (settled_below := version.properties.get(SETTLED_BELOW_KEY)) is None:
        return version
    events = {
        name: union_all(version[settled_table], version.read(name, start=settled_below))
        for name, settled_table in SETTLED_TABLE_NAMES.items()
    }
    return {**events, "pool_keys": version["pool_keys"]}
