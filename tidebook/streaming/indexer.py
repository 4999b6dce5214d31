"""The indexer, which consumes the message stream and maintains a store's fact and derived tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.config import IndexerConfig
from tidebook.plans.compaction import compact
from tidebook.plans.ingestion import (
    CHAIN_REVISION_KEY,
    ChainChange,
    apply_messages,
    discard_pending_blocks,
    replay_journal,
)
from tidebook.plans.journal import RESTORED_SEQ_KEY, filter_after_backup
from tidebook.session import concurrently, scheduler_pool
from tidebook.sources.message_log import MessageLog
from tidebook.sources.schemas import CHAIN_TABLES
from tidebook.sources.store import Store, Transaction, Version
from tidebook.streaming import runner
from tidebook.streaming.run_log import DeliveryLog, RunLog
from tidebook.streaming.views import (
    AnalyticalTables,
    OperationalSnapshots,
    TickLiquidity,
    MaterializedView,
)

logger = logging.getLogger(__name__)


def standard_views(config: IndexerConfig) -> list[MaterializedView]:
    """Return the views of a full node: tick liquidity, operational snapshots and analytical tables."""
    return [
        TickLiquidity(),
        OperationalSnapshots(config),
        AnalyticalTables(config, with_tick_liquidity=True),
    ]


class Indexer:
    """Indexes raw messages into a store. Each batch is committed atomically with its cursor.

    Views that may lag are refreshed in the background from a single committed version while indexing continues.
    The two use separate scheduler pools, so with ``spark.scheduler.mode=FAIR`` no batch queues behind a refresh.
    """

    def __init__(
        self,
        store: Store,
        config: IndexerConfig | None = None,
        views: Sequence[MaterializedView] | None = None,
    ) -> None:
        self.store = store
        self.config = config or IndexerConfig()
        self.views = standard_views(self.config) if views is None else list(views)
        if self.config.keeps_run_log:
            self.views.append(DeliveryLog(self.config.contracts))
        self._log = RunLog(store, self.config.keeps_run_log)
        self._last_delivery = time.monotonic()
        self._last_change: ChainChange | None = None
        self._refresher = ThreadPoolExecutor(
            max_workers=1, thread_name_prefix="refresh"
        )
        self._refresh: Future[Version] | None = None
        self._refreshed_revision: int | None = None

    def run(
        self,
        messages: DataFrame | MessageLog,
        interval: timedelta | None = None,
        until_seq: int | None = None,
        idle_timeout: timedelta | None = None,
    ) -> None:
        """Recover the store and index ``messages`` (a stream or a log), resuming where the previous run stopped.

        Args:
            interval: how often to poll for new messages. If omitted, the run ends once all available
                messages are indexed and all views are up to date.
            until_seq: stop after this message, leaving the store as of that point in the stream.
            idle_timeout: raise ``TimeoutError`` if no block arrives for this long, so that a supervisor
                can detect a stalled source. Heartbeats do not reset the timeout.
        """
        if interval:
            if (
                self.store.spark.sparkContext.getConf().get("spark.scheduler.mode")
                != "FAIR"
            ):
                logger.warning(
                    "spark.scheduler.mode is not FAIR, so batches will queue behind refreshes"
                )
            self.start()
        else:
            self.recover()
        try:
            self.follow(messages, interval, until_seq, idle_timeout)
        finally:
            self.wait_for_refresh()
        self.flush()

    def follow(
        self,
        messages: DataFrame | MessageLog,
        interval: timedelta | None = None,
        until_seq: int | None = None,
        idle_timeout: timedelta | None = None,
    ) -> None:
        """Like :meth:`run`, but without recovery or the final flush. A refresh may still be running on return."""

        def check_for_stall() -> None:
            if (
                idle_timeout
                and time.monotonic() - self._last_delivery
                > idle_timeout.total_seconds()
            ):
                raise TimeoutError(f"no block has been delivered for {idle_timeout}")

        if interval and until_seq is not None:
            raise ValueError("a run either keeps looking for messages or stops at one")
        if is_message_log := isinstance(messages, MessageLog):
            query_name = "messages-by-seq"
            restored_seq = self.store.current.properties.get(RESTORED_SEQ_KEY)
            stream = messages.stream(
                runner.get_checkpoint_path(self.store, query_name),
                restored_seq,
                until_seq,
            )
        else:
            query_name = "messages"
            stream = filter_after_backup(messages, self.store.current)
            if until_seq is not None:
                # Use a separate checkpoint so that the main one does not mark filtered-out messages as processed.
                query_name = f"messages-until-{until_seq}"
                stream = stream.where(col("seq") <= until_seq)
        self._last_delivery = time.monotonic()
        with self._log.observing(
            stream, runner.get_checkpoint_path(self.store, query_name)
        ) as observed_stream:
            runner.run(
                *(observed_stream, self.store, self._apply, query_name, interval),
                transaction=self._log.transaction,
                after_commit=self._refresh_if_due,
                when_idle=check_for_stall,
                paces_itself=is_message_log,
            )

    def start(self) -> None:
        """Run :meth:`recover`, then immediately publish the views that must not lag."""
        self.recover()
        self.flush([view for view in self.views if not view.may_lag])

    def recover(self, rebuild_all: bool = False) -> None:
        """Create missing tables, discard pending blocks beyond the cursor, and rebuild or repair the views.

        A view is rebuilt if it has missed a chain change, or if ``rebuild_all`` is set. Tick
        liquidity is always recomputed. No new version is committed if nothing needs to change.
        """
        self.wait_for_refresh()
        start_time = time.monotonic()
        with self._log.transaction() as tx:
            for table in (*CHAIN_TABLES, "pool_keys", "quarantine", "cursor"):
                tx.create(table)
            pending_seq = discard_pending_blocks(tx)
            stale_views = self.views if rebuild_all else self._out_of_step(tx)
            concurrently(
                tx.spark,
                *(
                    partial(view.repair, tx)
                    for view in self.views
                    if view not in stale_views
                ),
            )
            self._rebuild(tx, stale_views)
            if pending_seq is not None:
                self._propagate(tx, replay_journal(tx, pending_seq, self.config))
            compact(tx)
            self._log.add(tx, start_time, "start")

    def apply(self, messages: DataFrame) -> None:
        """Index a single non-streaming batch of messages."""
        with self._log.transaction() as tx:
            self._apply(tx, messages)
            compact(tx)
        self._refresh_if_due()
        self._log.write_notes()

    def flush(self, views: Sequence[MaterializedView] | None = None) -> None:
        """Refresh ``views`` (all by default) without waiting for the chain head or their refresh interval."""
        self.wait_for_refresh()
        with self._log.transaction() as tx:
            self._rebuild(tx, self._out_of_step(tx))
            self._flush(tx, self.views if views is None else views)
            compact(tx)
        self._log.write_notes()

    def refresh_in_background(self) -> Future[Version]:
        """Start refreshing the views that may lag, unless a refresh of the current chain revision is already running.

        The future resolves to a snapshot of that revision, including the tables published by the refresh.
        """
        revision = self.store.current.properties.get(CHAIN_REVISION_KEY)
        if not self._is_refreshing() or revision != self._refreshed_revision:
            self.wait_for_refresh()
            self._refreshed_revision = revision
            self._refresh = self._refresher.submit(
                self._flush_lagging, self.store.current
            )
        return self._refresh

    def wait_for_refresh(self) -> None:
        """Block until any running refresh finishes. Failures are already logged and are not raised here."""
        wait([self._refresh] if self._refresh else [])

    def _is_refreshing(self) -> bool:
        return self._refresh is not None and not self._refresh.done()

    def _refresh_if_due(self) -> None:
        change, self._last_change = self._last_change, None
        if not change or self._is_refreshing():
            return
        if any(
            view.may_lag and view.is_due(self.store.current, change)
            for view in self.views
        ):
            self.refresh_in_background()

    def _flush_lagging(self, version: Version) -> Version:
        views = [view for view in self.views if view.may_lag]
        start_time = time.monotonic()
        try:
            with scheduler_pool(version.spark, "refresh"), self._log.transaction(
                version
            ) as tx:
                self._flush(tx, views)
                compact(tx)
        except Exception as error:
            logger.exception(
                "a refresh failed; its earlier tables stay, and it is tried again with the next batch"
            )
            with self._log.transaction(version) as error_tx:
                for log_entry in filter(
                    None, (view.describe_flush(version) for view in views)
                ):
                    self._log.add(error_tx, start_time, **log_entry, error=repr(error))
            raise
        return tx.frozen()

    def _flush(self, tx: Transaction, views: Sequence[MaterializedView]) -> None:
        def flush_view(view: MaterializedView) -> None:
            start_time = time.monotonic()
            log_entry = view.describe_flush(tx)
            view.flush(tx)
            if log_entry:
                self._log.add(tx, start_time, **log_entry)

        concurrently(tx.spark, *(partial(flush_view, view) for view in views))

    def _apply(
        self, tx: Transaction, messages: DataFrame, batch_id: int | None = None
    ) -> None:
        start_time = time.monotonic()
        with scheduler_pool(tx.spark, "indexing"):
            self._rebuild(tx, self._out_of_step(tx))
            if not (change := apply_messages(tx, messages, self.config)):
                return
            self._propagate(tx, change)
        self._log.add_batch(tx, start_time, change, batch_id)
        self._last_change = change
        if change.head_time is not None:
            self._last_delivery = time.monotonic()

    def _propagate(self, tx: Transaction, change: ChainChange) -> None:
        def update_view(view: MaterializedView) -> None:
            view.update(tx, change)
            if not view.may_lag and view.is_due(tx, change):
                self._flush(tx, [view])

        concurrently(tx.spark, *(partial(update_view, view) for view in self.views))
        self._mark_in_step(tx)

    def _rebuild(self, tx: Transaction, views: Sequence[MaterializedView]) -> None:
        concurrently(tx.spark, *(partial(view.rebuild, tx) for view in views))
        self._mark_in_step(tx)

    def _out_of_step(self, tx: Transaction) -> list[MaterializedView]:
        revision = tx.properties.get(CHAIN_REVISION_KEY, 0)
        return [
            view
            for view in self.views
            if tx.properties.get(_view_revision_key(view)) != revision
        ]

    def _mark_in_step(self, tx: Transaction) -> None:
        for view in self.views:
            tx.properties[_view_revision_key(view)] = tx.properties.get(
                CHAIN_REVISION_KEY, 0
            )


def _view_revision_key(view: MaterializedView) -> str:
    return f"{CHAIN_REVISION_KEY}/{type(view).__name__}"
