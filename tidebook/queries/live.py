"""Streaming queries that each maintain a table incrementally and return it once a folder's rows are all processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics.pools import state_events
from tidebook.config import IndexerConfig
from tidebook.ingest.abi import Event
from tidebook.plans.backups import restore_from_backup
from tidebook.plans.declared_events import TOKEN_TRANSFER_SIGNATURE, Subscription
from tidebook.plans.summaries import with_pool_id
from tidebook.sources.store import Store
from tidebook.sources.tables import Backup
from tidebook.streaming.alerts import track_price_alerts
from tidebook.streaming.declared_events import DeclaredEvents
from tidebook.streaming.indexer import Indexer
from tidebook.streaming.pool_states import track_pool_states
from tidebook.streaming.prices import track_hourly_prices
from tidebook.streaming.sessions import track_locker_sessions
from tidebook.streaming.views import HourlyVolume, PositionOwners, TickLiquidity


def maintain_tick_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain liquidity by pool and tick, starting from the stored updates and retracting orphaned ones."""
    backup = Backup(spark, folder)
    store = restore_from_backup(
        Store.scratch(spark, "ticks"), backup, ["pool_keys", *TickLiquidity.ROUTES]
    )
    Indexer(store, IndexerConfig(routes=TickLiquidity.ROUTES), [TickLiquidity()]).run(
        backup.stream("stream_messages")
    )
    return with_pool_id(store["tick_liquidity"], store)


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly volume and fees from the streamed blocks, retracting orphaned events."""
    backup = Backup(spark, folder)
    store = restore_from_backup(Store.scratch(spark, "volume"), backup, ["pool_keys"])
    Indexer(store, IndexerConfig(routes=HourlyVolume.ROUTES), [HourlyVolume()]).run(
        backup.stream("stream_messages")
    )
    return with_pool_id(store["live_hourly_volume"], store).drop("core_address")


def stream_position_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Track the owner of each position token, starting from the stored transfers and retracting orphaned ones."""
    backup = Backup(spark, folder)
    store = restore_from_backup(
        Store.scratch(spark, "owners"), backup, PositionOwners.ROUTES
    )
    indexer = Indexer(
        store, IndexerConfig(routes=PositionOwners.ROUTES), [PositionOwners()]
    )
    indexer.run(backup.stream("stream_messages"))
    return store["position_owners"]


def stream_token_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Index token transfers from their ABI declaration as blocks arrive, excluding the exchange's own contracts."""
    backup = Backup(spark, folder)
    config = IndexerConfig(routes=PositionOwners.ROUTES, journals_all_logs=True)
    store = restore_from_backup(
        Store.scratch(spark, "transfers"), backup, ["pool_keys"]
    )
    transfers_view = DeclaredEvents(
        [Subscription("token_transfers", Event.parse(TOKEN_TRANSFER_SIGNATURE))], config
    )
    Indexer(store, config, [transfers_view]).run(backup.stream("stream_messages"))
    address_exprs = "`from` AS from_address", "`to` AS to_address"
    return store["token_transfers"].selectExpr(
        "event_id", "emitter AS token", *address_exprs, "value"
    )


def stream_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly pair prices from a stream of swaps."""
    backup = Backup(spark, folder)
    store = Store.scratch(spark, "prices")
    track_hourly_prices(backup.stream("swaps"), backup, store)
    return store["hourly_price_data"]


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-hour sliding windows in a stream of swaps where a pool's price moved by about two percent or more."""
    backup = Backup(spark, folder)
    store = Store.scratch(spark, "alerts")
    track_price_alerts(backup.stream("swaps"), backup, store)
    return store["price_alerts"]


def stream_locker_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group a stream of swaps into sessions of continuous trading per locker."""
    backup = Backup(spark, folder)
    store = Store.scratch(spark, "sessions")
    track_locker_sessions(backup.stream("swaps"), backup, store)
    return store["locker_sessions"]


def stream_pool_states(spark: SparkSession, folder: str) -> DataFrame:
    """Track each pool's price and liquidity from streams of swaps, initializations and position updates."""
    backup = Backup(spark, folder)
    store = Store.scratch(spark, "states")
    streams = {
        name: backup.stream(name)
        for name in ("swaps", "pool_initializations", "position_updates")
    }
    track_pool_states(state_events(streams), store)
    return store["live_pool_states"]
