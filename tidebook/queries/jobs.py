"""Indexer and maintenance jobs, each run to completion on a working copy of a folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    percentile_approx,
    unix_seconds,
)

from tidebook.analytics.pools import STATE_FACTS, colocated_pool_states, pool_states
from tidebook.config import IndexerConfig
from tidebook.ingest.messages import IS_DELIVERY, IS_HEAD
from tidebook.operators.joins import union_all
from tidebook.plans import journal, summaries
from tidebook.plans.analytical import build_rollups, refresh_analytical, refresh_rollup
from tidebook.plans.backups import (
    export_store,
    build_inventory,
    restore_from_backup,
    sync_store,
)
from tidebook.plans.declared_events import (
    unpivot_event_fields,
    index_events,
    get_default_subscriptions,
)
from tidebook.plans.incentive_drop import DEFAULT_BUDGET, publish_drop
from tidebook.plans.ingestion import apply_messages, merge_pool_keys
from tidebook.plans.operational import refresh_operational
from tidebook.plans.repair import ROLLUP_FACTS, repair_rollups
from tidebook.session import new_scratch_path
from tidebook.sources.message_log import MessageLog
from tidebook.sources.store import Store
from tidebook.sources.tables import (
    MAX_BLOCK_BOUND,
    Backup,
    BlockRange,
    get_head_timestamp,
    open_backup,
    open_tables,
)
from tidebook.sources.warehouse import PoolWarehouse
from tidebook.streaming.indexer import Indexer
from tidebook.streaming.run_log import get_delivery_timings
from tidebook.streaming.views import OperationalSnapshots, TickLiquidity

_MAX_TIMESTAMP = 2**40


def _create_operational_indexer(store: Store) -> Indexer:
    return Indexer(
        store, views=[TickLiquidity(), OperationalSnapshots(IndexerConfig())]
    )


def _get_first_head_seq(messages: DataFrame) -> int | None:
    return messages.where(f"{IS_DELIVERY} AND {IS_HEAD}").agg(F.min("seq")).first()[0]


def _get_median_delivery_seq(messages: DataFrame) -> int | None:
    return (
        messages.where(IS_DELIVERY)
        .select("seq")
        .distinct()
        .agg(percentile_approx("seq", 0.5))
        .first()[0]
    )


def _index_and_export(backup: Backup, messages: DataFrame) -> Backup:
    indexer = Indexer(
        restore_from_backup(Store.scratch(backup.spark, "exporting"), backup), views=[]
    )
    indexer.recover()
    indexer.apply(messages)
    return export_store(indexer.store, new_scratch_path(backup.spark, "export"))


def run_indexer(
    spark: SparkSession, folder: str, config: IndexerConfig | None = None
) -> DataFrame:
    """Restore the backup, index the entire stream, and return each pool's state and statistics."""
    backup = Backup(spark, folder)
    store = restore_from_backup(Store.scratch(spark, "indexer"), backup)
    Indexer(store, config).run(backup.stream("stream_messages"))
    return summaries.build_pool_overview(store)


def refresh_while_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh analytics in the background at the chain head and again after indexing; return token totals for both."""
    backup = Backup(spark, folder)
    indexer = Indexer(restore_from_backup(Store.scratch(spark, "refreshing"), backup))
    indexer.recover()
    refresh_future = None
    if (head_seq := _get_first_head_seq(backup["stream_messages"])) is not None:
        indexer.follow(backup.stream("stream_messages"), until_seq=head_seq)
        refresh_future = indexer.refresh_in_background()
    indexer.follow(backup.stream("stream_messages"))
    indexer.flush()
    versions = {"final": indexer.store.current} | (
        {"head": refresh_future.result()} if refresh_future else {}
    )
    totals = (
        summaries.compute_token_totals(version).selectExpr(f"'{name}' AS refresh", "*")
        for name, version in versions.items()
    )
    return union_all(*totals)


def export_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Index the stream on top of the backup, export the store, and return a summary of the export."""
    backup = open_backup(spark, folder)
    return summaries.build_export_overview(
        _index_and_export(backup, backup["stream_messages"])
    )


def start_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a node at the chain head, resume a second node from the export, and return the handover summary."""
    backup = open_backup(spark, folder)
    messages = backup["stream_messages"]
    handover_seq = _get_first_head_seq(
        messages.where("cursor_order_key = block_number")
    )
    exported_tables = _index_and_export(
        backup, messages.where(col("seq") <= lit(handover_seq))
    )

    second_indexer = _create_operational_indexer(
        restore_from_backup(Store.scratch(spark, "second-node"), exported_tables)
    )
    second_indexer.start()
    second_indexer.follow(backup.stream("stream_messages"))
    second_indexer.flush()
    return summaries.build_handover_overview(exported_tables, second_indexer.store)


def index_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Index the stream into a store seeded with only the pool keys, and return the events in its fact tables."""
    backup = Backup(spark, folder)
    store = restore_from_backup(Store.scratch(spark, "facts"), backup, ["pool_keys"])
    Indexer(store, views=[]).run(backup.stream("stream_messages"))
    return summaries.list_indexed_events(store)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Index half of the stream, resume from the checkpoint with a new indexer, and return the indexed blocks."""
    backup = Backup(spark, folder)
    messages = MessageLog(spark, backup.path("stream_messages"))
    initial_store = restore_from_backup(
        Store.scratch(spark, "resumed"), backup, ["pool_keys"]
    )
    Indexer(initial_store, views=[]).run(
        messages, until_seq=_get_median_delivery_seq(backup["stream_messages"])
    )

    reopened_store = Store(spark, initial_store.root)
    Indexer(reopened_store, views=[]).run(messages)
    return summaries.list_indexed_blocks(reopened_store)


def monitor_indexer(spark: SparkSession, folder: str) -> DataFrame:
    """Index the stream in two halves with a run log, and return when each delivery was indexed and analysed."""
    backup = Backup(spark, folder)
    messages = MessageLog(spark, backup.path("stream_messages"))
    indexer = Indexer(
        restore_from_backup(Store.scratch(spark, "monitored"), backup),
        IndexerConfig(keeps_run_log=True),
    )
    indexer.recover()
    indexer.follow(
        messages, until_seq=_get_median_delivery_seq(backup["stream_messages"])
    )
    indexer.follow(messages)
    indexer.flush()
    return get_delivery_timings(indexer.store)


def index_events_from_abi(spark: SparkSession, folder: str) -> DataFrame:
    """Index the exchange's events and all token transfers from their ABI declarations, and return every decoded field."""
    store = Store.scratch(spark, "declared")
    subscriptions = get_default_subscriptions()
    with store.transaction() as tx:
        index_events(tx, Backup(spark, folder)["stream_messages"], subscriptions)
    return unpivot_event_fields(store, subscriptions)


def build_incentive_drop(
    spark: SparkSession, folder: str, budget: int = DEFAULT_BUDGET
) -> DataFrame:
    """Allocate each pool's budget by in-range liquidity, and return the published claims with their proofs."""
    store = Store.scratch(spark, "drop")
    with store.transaction() as tx:
        publish_drop(tx, open_tables(spark, folder), budget)
    return store["drop_claims"]


def prune_journal(spark: SparkSession, folder: str, depth: int = 500_000) -> DataFrame:
    """Journal all messages, prune those more than ``depth`` blocks old, and return an overview of the retained ones."""
    store = Store.scratch(spark, "journal")
    with store.transaction() as tx:
        journal.append_new_messages(
            tx,
            Backup(spark, folder)["stream_messages"],
            IndexerConfig(journals_all_logs=True),
        )
    with store.transaction() as tx:
        journal.prune_messages(tx, depth)
    return journal.build_journal_overview(store.current)


def sync_from_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the backup, apply all messages in one batch, and return the store's inventory by table and day."""
    backup = Backup(spark, folder)
    store = Store.scratch(spark, "synced")
    sync_store(store, backup, backup["stream_messages"], IndexerConfig())
    return build_inventory(store)


def startup_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the backup to the block just before the stream starts, and return the effect on each pool."""
    backup = Backup(spark, folder)
    cursor = (
        backup["stream_messages"]
        .where(IS_DELIVERY)
        .agg(min_by("block_number", "seq") - 1)
        .first()[0]
    )
    store = restore_from_backup(
        Store.scratch(spark, "recovered"), backup, cursor=cursor
    )
    pending_range = BlockRange(
        store.current, start=MAX_BLOCK_BOUND if cursor is None else cursor + 1
    )
    _create_operational_indexer(store).start()
    return summaries.build_recovery_overview(store, discarded=pending_range)


def pool_keys_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pools declared in the stream into the stored pool keys, and return all pools."""
    backup = Backup(spark, folder)
    store = restore_from_backup(
        Store.scratch(spark, "pool-keys"), backup, ["pool_keys"], copy=True
    )
    with store.transaction() as tx:
        merge_pool_keys(tx, backup["stream_messages"], IndexerConfig())
    return summaries.build_pool_directory(store)


def refresh_operational_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four operational snapshots, and return them joined into one row per pool."""
    store = restore_from_backup(
        Store.scratch(spark, "operational"), Backup(spark, folder)
    )
    with store.transaction() as tx:
        refresh_operational(tx)
    return summaries.build_operational_overview(store)


def refresh_analytical_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh of the rollups and analytical snapshots, and return each pool's main metrics."""
    store = restore_from_backup(
        Store.scratch(spark, "analytical"), Backup(spark, folder)
    )
    with store.transaction() as tx:
        refresh_analytical(tx)
    return summaries.build_analytical_overview(store)


def refresh_analytical_since(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rollups as of one period ago, incrementally refresh the last two periods, and return all rollup rows."""
    table_names = ("blocks", "pool_keys", *ROLLUP_FACTS)
    store = restore_from_backup(
        Store.scratch(spark, "periodic"), Backup(spark, folder), table_names, copy=True
    )
    head_timestamp = get_head_timestamp(store)
    period_seconds = IndexerConfig().refresh_seconds
    with store.transaction() as tx:
        refresh_analytical(tx, until=head_timestamp - period_seconds)
        TickLiquidity().rebuild(tx)
    with store.transaction() as tx:
        first_hour = refresh_analytical(
            tx, since=head_timestamp - 2 * period_seconds, ticks=tx["tick_liquidity"]
        )
    return summaries.union_rollups(store, first_hour)


def rollup_upsert_after_reorg(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stream, upsert the hourly volume, and flag the rows left stale by reorganisations."""
    rollup = "hourly_volume_by_token"
    routes = ("swaps", "fees_accumulated")
    backup = Backup(spark, folder)
    messages = backup["stream_messages"]
    store = restore_from_backup(
        Store.scratch(spark, "upserted"), backup, ["blocks", "pool_keys", *routes]
    )
    with store.transaction() as tx:
        previous_df = refresh_rollup(tx, rollup)
    min_block_time = coalesce(unix_seconds(F.min("block_time")), lit(_MAX_TIMESTAMP))
    since = messages.where(IS_DELIVERY).agg(min_block_time).first()[0]
    with store.transaction() as tx:
        apply_messages(tx, messages, IndexerConfig(routes=routes))
        recomputed_df = refresh_rollup(tx, rollup, since, keep_vanished=True)
    return summaries.with_pool_id(
        summaries.classify_upsert_outcomes(
            rollup, store[rollup], previous_df, recomputed_df, since
        ),
        store,
    )


def repair_rollups_after_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the stream without a refresh, repair the drifted rollup partitions, and return the drift report."""
    backup = Backup(spark, folder)
    store = restore_from_backup(
        Store.scratch(spark, "repaired"), backup, ["blocks", "pool_keys", *ROLLUP_FACTS]
    )
    with store.transaction() as tx:
        build_rollups(tx)
    with store.transaction() as tx:
        apply_messages(
            tx, backup["stream_messages"], IndexerConfig(routes=ROLLUP_FACTS)
        )
    with store.transaction() as tx:
        return repair_rollups(tx)


def warehouse_pool_states(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backup into a warehouse bucketed by pool, update it from the stream, and return each pool's state."""
    backup = Backup(spark, folder)
    store = restore_from_backup(
        Store.scratch(spark, "warehoused"),
        backup,
        ["blocks", "pool_keys", *STATE_FACTS],
    )
    warehouse = PoolWarehouse.write(
        store.current, new_scratch_path(spark, "warehouse"), STATE_FACTS
    )
    with store.transaction() as tx:
        apply_messages(tx, backup["stream_messages"], IndexerConfig(routes=STATE_FACTS))
    return warehouse.update(store.current).by_pool(
        colocated_pool_states, for_busy=pool_states
    )
