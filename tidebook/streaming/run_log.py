"""The indexer's run log: counts, lag and duration for every startup, batch and refresh.

A step's entry is committed atomically with the step's own writes, as a pending entry (a *note*) in the store's
properties. This needs no Spark job, and a crash cannot lose or duplicate an entry. Pending entries are flushed to the
``run_log`` table concurrently with the next batch, once Spark's progress report supplies the streaming query metrics.
"""

from __future__ import annotations

import json
import logging
import math
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tidebook.config import Contracts
from tidebook.ingest.logs import routed_log_count_sql
from tidebook.ingest.messages import IS_DELIVERY
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import Order, last_non_null, with_running_aggregates
from tidebook.plans.compaction import compact
from tidebook.plans.ingestion import CHAIN_REVISION_KEY, ChainChange
from tidebook.sources.schemas import TABLES
from tidebook.sources.store import Store, Transaction, Version
from tidebook.sources.tables import Tables
from tidebook.streaming.views import MaterializedView

logger = logging.getLogger(__name__)

_NOTE_PREFIX = "run_log/note/"
_OBSERVATION_NAME = "messages"
# Batch commit latency, measured from the latest block's timestamp and from the oldest message's arrival.
_LATENCY_SOURCE_COLUMNS = {"lag_ms": "head_time", "queued_ms": "received_at"}
# Spark reports query termination promptly, unless the query never started.
_COMPLETION_TIMEOUT_SECONDS = 30


class RunLog:
    """Records step timings for one store's indexer. They are always logged, and also persisted if ``is_stored``."""

    def __init__(self, store: Store, is_stored: bool) -> None:
        self._store, self._is_stored = store, is_stored
        self._steps: dict[Transaction, list[dict[str, Any]]] = {}
        self._moving = threading.Lock()

    @contextmanager
    def transaction(self, base_version: Version | None = None) -> Iterator[Transaction]:
        """Open a store transaction that also commits a pending entry for each step recorded with :meth:`add`."""
        with self._store.transaction(base_version) as tx:
            steps = self._steps[tx] = []
            try:
                yield tx
            finally:
                del self._steps[tx]
            now = time.time()
            for step in steps if self._is_stored else []:
                counter_key = f"run_log/count/{step['step']}"
                number = tx.properties[counter_key] = (
                    tx.properties.get(counter_key, 0) + 1
                )
                metadata = {
                    "number": number,
                    "finished_at": now,
                    "chain_revision": tx.properties.get(CHAIN_REVISION_KEY, 0),
                }
                tx.properties[f"{_NOTE_PREFIX}{step['step']}/{number}"] = (
                    step | metadata
                )

    def add(
        self, tx: Transaction, start_time: float, step: str, **metrics: Any
    ) -> None:
        """Record a step that just finished. ``start_time`` is a monotonic time; other times are Unix seconds."""
        duration_ms = max(math.ceil(1000 * (time.monotonic() - start_time)), 1)
        logger.info("%s took %d ms: %s", step, duration_ms, metrics)
        self._steps[tx].append({"step": step, "duration_ms": duration_ms, **metrics})

    def add_batch(
        self,
        tx: Transaction,
        start_time: float,
        change: ChainChange,
        batch_id: int | None,
    ) -> None:
        counts = {
            name: getattr(change, name)
            for name in ("events_added", "logs_rejected", "blocks_deleted")
        }
        counts |= {
            name: change.arrival.summary[name] for name in ("messages", "routed_logs")
        }
        self.add(
            tx,
            start_time,
            "batch",
            **counts,
            head_time=change.head_time,
            micro_batch=batch_id,
        )

    @contextmanager
    def observing(self, messages: DataFrame, query_name: str) -> Iterator[DataFrame]:
        """Yield the stream with observed metrics, and enrich each batch's pending entries from the query's progress.

        A batch is read more than once, so only metrics unaffected by repeated reads are used.
        """
        if not self._is_stored:
            yield messages
            return
        metrics = (
            "min(seq) AS first_seq",
            "max(seq) AS last_seq",
            "min(double(received_at)) AS received_at",
        )
        streams = messages.sparkSession.streams
        with ThreadPoolExecutor(
            max_workers=1, thread_name_prefix="run-log"
        ) as executor:
            listener = _ProgressListener(
                query_name, lambda report: executor.submit(self._take_report, report)
            )
            streams.addListener(listener)
            try:
                yield messages.observe(_OBSERVATION_NAME, *map(expr, metrics))
            finally:
                listener.is_idle.wait(_COMPLETION_TIMEOUT_SECONDS)
                streams.removeListener(listener)
        self.write_notes()

    def write_notes(self, report: dict[str, Any] | None = None) -> None:
        """Flush pending entries to ``run_log``. Given a progress ``report``, those of later batches stay pending."""
        with self._moving, self._store.transaction() as tx:
            entries = []
            for key, entry in list(tx.properties.items()):
                if not key.startswith(_NOTE_PREFIX):
                    continue
                if (
                    not report
                    or entry.get("micro_batch") is None
                    or entry["micro_batch"] < report["micro_batch"]
                ):
                    entries.append(tx.properties.pop(key))
                elif entry["micro_batch"] == report["micro_batch"]:
                    entries.append(tx.properties.pop(key) | report)
            if entries:
                tx.append("run_log", self._as_rows(entries))
                compact(tx)

    def _take_report(self, report: dict[str, Any]) -> None:
        try:
            self.write_notes(report)
        except Exception:
            logger.exception(
                "the run log was not written; its notes stay, and go with those of the next batch"
            )

    def _as_rows(self, entries: list[dict[str, Any]]) -> DataFrame:
        schema_ddl = f"{TABLES['run_log'].ddl}, head_time timestamp, received_at timestamp".replace(
            "timestamp", "double"
        )
        parsed = from_json(lit(json.dumps(entries)), f"array<struct<{schema_ddl}>>")
        latencies = {
            name: expr(f"floor(1000 * (finished_at - {start_col}))")
            for name, start_col in _LATENCY_SOURCE_COLUMNS.items()
        }
        entries_df = self._store.spark.range(1, numPartitions=1).select(inline(parsed))
        return entries_df.withColumns(latencies)


class _ProgressListener(StreamingQueryListener):
    """Forwards the observed metrics and trigger duration of one query's micro-batches to a callback."""

    def __init__(
        self, query_name: str, on_progress: Callable[[dict[str, Any]], Any]
    ) -> None:
        self._query_name = query_name
        self._pass_on = on_progress
        self._run_id = None
        self.is_idle = threading.Event()
        self.is_idle.set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self._run_id = event.runId
            self.is_idle.clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            progress.name == self._query_name
            and _OBSERVATION_NAME in progress.observedMetrics
        ):
            timing = {
                "micro_batch": progress.batchId,
                "trigger_ms": progress.durationMs["triggerExecution"],
            }
            self._pass_on(timing | progress.observedMetrics[_OBSERVATION_NAME].asDict())

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.is_idle.set()


class DeliveryLog(MaterializedView):
    """Maintains ``delivery_log``: every delivery, live or orphaned, with the chain revision that first ingested it."""

    def __init__(self, contracts: Contracts) -> None:
        self.contracts = contracts

    def rebuild(self, tx: Transaction) -> None:
        tx.create("delivery_log")

    def update(self, tx: Transaction, change: ChainChange) -> None:
        if change.arrival and change.arrival.summary.highest_delivered is not None:
            deliveries = change.arrival.messages.rows.where(IS_DELIVERY)
            with_counts = deliveries.withColumn(
                "routed_logs", expr(routed_log_count_sql(self.contracts))
            )
            tx.append(
                "delivery_log",
                with_counts.withColumn(
                    "chain_revision", lit(tx.properties[CHAIN_REVISION_KEY])
                ),
            )


def get_delivery_timings(tables: Tables) -> DataFrame:
    """Return each logged delivery with timings for its batch and the first successful analytical refresh covering it."""
    entry_sql = "struct(number, finished_at, duration_ms, routed_logs)"
    step_types = ("batch", "operational", "analytical")
    success_aggs = (
        expr(f"min(IF(step = '{step}' AND error IS NULL, {entry_sql}, NULL)) AS {step}")
        for step in step_types
    )
    # Group each operational refresh with the batch committed in the same transaction.
    steps = (
        tables["run_log"].groupBy("chain_revision", "finished_at").agg(*success_aggs)
    )
    descending_order = Order("chain_revision", 16).then("finished_at").reversed()
    batches = with_running_aggregates(
        steps, [], descending_order, refresh=last_non_null("analytical")
    ).where("batch IS NOT NULL")
    lag_micros = "(unix_micros(finished_at) - unix_micros(block_time))"
    return lookup_join(tables["delivery_log"], batches, ["chain_revision"]).selectExpr(
        *("seq", "block_number", "block_time", "routed_logs"),
        *(
            "batch.number AS batch_id",
            "batch.routed_logs AS batch_logs",
            "finished_at AS committed_at",
        ),
        *("batch.duration_ms AS batch_ms", "operational.duration_ms AS operational_ms"),
        f"({lag_micros} - pmod({lag_micros}, 1000)) div 1000 AS lag_ms",
        *(
            "refresh.number AS refresh_id",
            "refresh.duration_ms AS refresh_ms",
            "refresh.finished_at AS published_at",
        ),
    )
