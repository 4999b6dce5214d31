"""Queries over the raw ``stream_messages`` table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics import ticks, treasury
from tidebook.config import DEFAULT_CONTRACTS
from tidebook.ingest import event_views, logs, messages, monitoring, pools, reorgs
from tidebook.ingest.backlog import Backlog
from tidebook.operators.joins import union_all
from tidebook.sources.schemas import PAIR_KEY
from tidebook.sources.store import Store
from tidebook.sources.tables import (
    Backup,
    BlockRange,
    get_facts_with_pool_columns,
    open_backup,
)


def message_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action and resulting cursor for each message."""
    return messages.classify_messages(Backup(spark, folder)["stream_messages"])


def log_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return every delivered log with its target fact table, if any."""
    return logs.route_logs(Backup(spark, folder)["stream_messages"], DEFAULT_CONTRACTS)


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write logs that cannot be decoded or matched to a pool to a quarantine table, and return it."""
    store = Store.scratch(spark, "quarantine")
    with store.transaction() as tx:
        tx.replace(
            "quarantine",
            monitoring.get_rejected_logs(
                Backlog(Backup(spark, folder)).screened_logs()
            ),
        )
    return store["quarantine"]


def reorg_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which delivered blocks are canonical and which message orphaned each of the others."""
    return reorgs.resolve_reorgs(Backup(spark, folder)["stream_messages"])


def pool_key_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pool ID and key hash of every pool referenced by an order, and whether the pool is known."""
    backup = Backup(spark, folder)
    return pools.compute_order_pool_hashes(
        backup["stream_messages"], backup["pool_keys"], DEFAULT_CONTRACTS
    )


def event_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stream as a changelog of event inserts and retractions."""
    return monitoring.build_changelog(Backlog(Backup(spark, folder)))


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-delivery metrics: logs routed, blocks deleted, lag and required refreshes."""
    return monitoring.compute_delivery_metrics(Backlog(Backup(spark, folder)))


def orphaned_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each transaction in an orphaned block as dropped, moved, or re-included at the same height."""
    return monitoring.classify_orphaned_transactions(Backlog(Backup(spark, folder)))


def decode_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical swaps, with their pool's tokens, exact amounts and exact price."""
    return event_views.swaps(Backlog(Backup(spark, folder)))


def decode_pool_initializations(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical pool initializations, with their configuration and initial price."""
    return event_views.pool_initializations(Backlog(Backup(spark, folder)))


def decode_position_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical liquidity deposits and withdrawals."""
    return event_views.position_updates(Backlog(Backup(spark, folder)))


def decode_pool_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical fee collections and fee donations."""
    return event_views.pool_fees(Backlog(Backup(spark, folder)))


def decode_twamm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical TWAMM order updates and proceeds withdrawals, with their pool."""
    return event_views.twamm_orders(Backlog(Backup(spark, folder)))


def decode_twamm_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical TWAMM order executions, with their pool."""
    return event_views.twamm_executions(Backlog(Backup(spark, folder)))


def decode_oracle_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical oracle snapshots, keeping the 160-bit counter at full precision."""
    return event_views.oracle_snapshots(Backlog(Backup(spark, folder)))


def decode_token_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical mints, transfers and burns of position tokens and order tokens."""
    return event_views.token_transfers(Backlog(Backup(spark, folder)))


def decode_incentives(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical funding and refund events for incentive drops, with running totals."""
    return event_views.incentives(Backlog(Backup(spark, folder)))


def decode_admin_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode canonical protocol fee withdrawals, extension registrations and token wrapper deployments."""
    return event_views.admin_events(Backlog(Backup(spark, folder)))


def twamm_order_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale rate, proceeds and holder of each streamed order."""
    return event_views.order_accounts(Backlog(Backup(spark, folder)))


def tick_liquidity_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Return tick liquidity changes caused by reorgs that re-executed position updates with different values."""
    return ticks.reorg_tick_adjustments(
        Backlog(Backup(spark, folder)).events("position_updates")
    )


def reorg_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth of each reorg and whether the stream announced it."""
    return monitoring.compute_reorg_depths(Backup(spark, folder)["stream_messages"])


def stream_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than ten minutes without a block, with the heartbeats received during each."""
    return monitoring.find_stalls(Backup(spark, folder)["stream_messages"])


def protocol_fee_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return accrued protocol revenue and withdrawn protocol fees by token, across the backup and subsequent stream."""
    backlog = Backlog(open_backup(spark, folder))
    retained_tables = BlockRange(backlog.tables, end=backlog.lowest_cut())
    streamed_events = backlog.live_events("position_updates", "protocol_fees_withdrawn")
    stored_updates = get_facts_with_pool_columns(
        retained_tables, "position_updates", *PAIR_KEY, "fee"
    )
    return treasury.fee_balances(
        union_all(stored_updates, streamed_events.where("route = 'position_updates'")),
        union_all(
            retained_tables["protocol_fees_withdrawn"],
            streamed_events.where("route = 'protocol_fees_withdrawn'"),
        ),
    )
