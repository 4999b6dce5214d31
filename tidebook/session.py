"""Utilities for Spark sessions, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.files import Folder

SESSION_SETTINGS = {
    # An amount that overflows its type must fail the job instead of becoming null.
    "spark.sql.ansi.enabled": "true",
    # AQE picks broadcast joins from runtime sizes and splits the skewed join partitions of busy pools.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting events when every pool or block partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Indexing and refreshes use separate scheduler pools, so a long refresh does not block indexing batches.
    "spark.scheduler.mode": "FAIR",
    # Alerts accept arbitrarily late swaps, so their state is unbounded. RocksDB keeps it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike legacy INT96, this encoding has statistics, so filters on an hour can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One indexer batch generates more classes than the default codegen cache holds. With artifact isolation
    # disabled, sessions cloned by streaming queries share these classes instead of recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Only hex strings are lowercased, so ICU case mappings are unnecessary.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("tidebook").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Use instead of :func:`materialize` in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which multiplies with each iteration's joins until
    query planning stalls. A Parquet table reports its actual size, which also lets Spark broadcast it.
    """
    return ScratchSpace().write(rows)


class ScratchSpace:
    """Context manager that tracks a job's intermediate tables and deletes any that remain on exit."""

    def __init__(self) -> None:
        self._names: dict[DataFrame, tuple[Folder, str]] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._names)

    def write(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = Folder(spark, get_shared_folder(spark))
        name = f"iteration-{uuid.uuid4().hex}"
        rows.write.parquet(f"{folder.root}/{name}")
        table = spark.read.schema(rows.schema).parquet(f"{folder.root}/{name}")
        self._names[table] = folder, name
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed. Tables not written by this instance are ignored."""
        for table in tables:
            if table in self._names:
                folder, name = self._names.pop(table)
                folder.remove(name)

    def advance(self, previous_table: DataFrame, next_df: DataFrame) -> DataFrame:
        """Write the next iteration's table and delete the previous one."""
        next_table = self.write(next_df)
        self.discard(previous_table)
        return next_table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup so that it outlives the ``with`` block."""
        self._names.pop(table, None)
        return table


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a cloned session that deletes a query's shuffle files as soon as the query ends.

    Spark otherwise keeps the files until garbage collection triggers cleanup. Other queries are unaffected.
    """
    spark = rows.sparkSession
    cloned_session = spark.newSession()
    overrides = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return bind_to_session(cloned_session, rows)


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to another session in the same application through a global temporary view."""
    view_name = f"handover_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run this thread's jobs in the named scheduler pool. Only takes effect if ``spark.scheduler.mode`` is FAIR."""
    sc = spark.sparkContext
    previous_pool = sc.getLocalProperty("spark.scheduler.pool")
    sc.setLocalProperty("spark.scheduler.pool", name)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.scheduler.pool", previous_pool)


def concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]
        return [future.result() for future in futures]
