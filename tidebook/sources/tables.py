"""Table sources: backup readers, block-range filters, and helpers that join events to blocks and pools."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    max_by,
    unix_seconds,
)

from tidebook.functions.times import to_utc_date, truncate_to_hour, timestamp_lit
from tidebook.operators.joins import (
    SALT_COLUMN,
    is_auto_broadcast_enabled,
    hot_key_salts,
    is_broadcastable,
    lookup_join,
    salted_lookup_join,
    join_with_salts,
    union_all,
    salt_join_inputs,
)
from tidebook.operators.shuffles import sort_for_shuffle, estimate_task_count
from tidebook.session import materialize
from tidebook.sources.files import Folder
from tidebook.sources.schemas import (
    CHAIN_TABLES,
    DUMP_TABLES,
    EVENT_KEY_COLUMNS,
    FACT_TABLES,
    MERGED_FACTS,
    PAIR_KEY,
    POOL_KEY,
    POSITION_KEY,
    TABLES,
)
from tidebook.sources.store import Store, Version

# Without a limit, a backlog of any size would be processed as a single atomic batch.
BYTES_PER_BATCH = 256 * 2**30

MAX_BLOCK_BOUND = 2**62

# At three bigints per row this is about 100 MB, and covers 128 million consecutive blocks.
MAX_BROADCAST_RUNS = 2_000_000

# Empty marker files that an export writes before and after its tables, respectively.
EXPORT_STARTED = "_EXPORT_STARTED"
EXPORT_FINISHED = "_EXPORT_FINISHED"


class Tables(Protocol):
    """A mapping from table name to DataFrame, such as a backup, a store, or a plain dictionary."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Backup:
    """A read-only folder with one Parquet file or directory, ``<table>.parquet``, for each table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Folder(spark, self.folder)
        self._opened: dict[str, DataFrame] = {}
        if self._files.has(EXPORT_STARTED) and not self._files.has(EXPORT_FINISHED):
            raise FileNotFoundError(f"the export at {self.folder} is unfinished")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has_files_of(self, name: str) -> bool:
        """Return whether the table has its own files at :meth:`path` and can therefore be read in place."""
        return self._files.has(self.path(name).rpartition("/")[2])

    def __contains__(self, name: str) -> bool:
        return self.has_files_of(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, name, self.path(name))
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up files added later."""
        # Spark streams from a directory or a glob. This glob also matches a table stored as a single file.
        return read_stream(
            self.spark, name, f"{self.folder}/{{{name}.parquet}}", files_per_batch
        )


class DatabaseDump(Backup):
    """A full database backup. Its ``backup_`` files add the cursor and the other seven fact tables."""

    _RENAMED = ("protocol_fees_withdrawn", "twamm_proceeds_withdrawals")

    def path(self, name: str) -> str:
        return super().path(f"backup_{name}" if name in self._RENAMED else name)

    def __contains__(self, name: str) -> bool:
        return name in ("cursor", *MERGED_FACTS) or super().__contains__(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name == "cursor":
            return self["backup_cursor"].orderBy(desc("order_key")).limit(1)
        if name in MERGED_FACTS:
            return (
                self["backup_other_events"]
                .where(col("route") == name)
                .select(*FACT_TABLES[name].columns)
            )
        return super().__getitem__(name)


def open_backup(spark: SparkSession, folder: str) -> Backup:
    """Open a backup for bootstrapping a node, as a :class:`DatabaseDump` if it includes a cursor."""
    backup = Backup(spark, folder)
    return DatabaseDump(spark, folder) if "backup_cursor" in backup else backup


def read_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files using the schema of table ``name``, failing on malformed records."""
    return spark.read.load(
        path, file_format, (TABLES | DUMP_TABLES)[name].ddl, mode="FAILFAST"
    )


def read_stream(
    spark: SparkSession,
    name: str,
    path: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Like :func:`read_table`, but return a stream that also picks up files added later, regardless of their age."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.load(
        path,
        file_format,
        TABLES[name].ddl,
        mode="FAILFAST",
        maxFileAge="36500d",
        **rate_limit,
    )


def open_tables(spark: SparkSession, folder: str, whole_dump: bool = False) -> Tables:
    """Open a folder as a store, falling back to a backup. ``whole_dump`` includes the :class:`DatabaseDump` tables."""
    store = Store(spark, folder)
    return (
        store.current
        if store.version
        else (open_backup if whole_dump else Backup)(spark, folder)
    )


def reopen_tables(tables: Tables) -> Tables:
    """Reopen the tables to pick up new data. A backup or store otherwise keeps its initial file listing."""
    if isinstance(tables, Backup):
        return type(tables)(tables.spark, tables.folder)
    return (
        Store(tables.spark, tables.root).current
        if isinstance(tables, Store)
        else tables
    )


class CachingTables:
    """A table source that caches join inputs across queries: the block-to-hour lookup and hot-pool salts."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables
        self._findings: dict[str, Any] = {}
        self._finding = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def once(self, cache_key: str, compute: Callable[[], Any]) -> Any:
        with self._finding:
            if cache_key not in self._findings:
                self._findings[cache_key] = compute()
            return self._findings[cache_key]


def _get_or_compute(tables: Tables, cache_key: str, compute: Callable[[], Any]) -> Any:
    return (
        tables.once(cache_key, compute)
        if isinstance(tables, CachingTables)
        else compute()
    )


@dataclass(frozen=True)
class BlockRange:
    """A table source that filters blocks and events to block numbers in ``[start, end)``; other tables are unfiltered.

    The bounds are literals, so they are pushed down to the Parquet scans. If no block in the range is older than
    the Unix time ``since``, passing it also prunes a store's earlier date partitions.
    """

    tables: Tables
    start: int | None = None
    end: int | None = None
    since: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        tables = self.tables.current if isinstance(self.tables, Store) else self.tables
        if name in CHAIN_TABLES and isinstance(tables, Version):
            df = tables.read(name, self.start, self.since)
        elif name in CHAIN_TABLES and self.start is not None:
            df = tables[name].where(col("block_number") >= self.start)
        else:
            df = tables[name]
        if name in CHAIN_TABLES and self.end is not None:
            df = df.where(col("block_number") < self.end)
        return df


def with_block_time(events: DataFrame, tables: Tables) -> DataFrame:
    """Add ``block_time`` to events."""
    return events.join(
        tables["blocks"].select("block_number", "block_time"), "block_number"
    )


def with_hour(events: DataFrame, tables: Tables, keep_all: bool = False) -> DataFrame:
    """Add the block's UTC ``hour`` to each event, usually without shuffling the events.

    The blocks table is usually too large to broadcast, but consecutive blocks share an hour. Each run of 64 block
    numbers is therefore packed into one row per hour, with a bitmap of the blocks that exist. The packed
    table is broadcast if its row count is small enough, and joined normally otherwise.
    Events with no matching block are dropped unless ``keep_all`` is set.
    """
    how = "left" if keep_all else "inner"
    block_hours = tables["blocks"].select(
        "block_number", truncate_to_hour("block_time").alias("hour")
    )
    if is_broadcastable(block_hours):
        return events.join(block_hours, "block_number", how)
    run_id = expr("shiftright(block_number, 6)")
    block_bit = expr("shiftleft(1L, int(block_number & 63))")

    def build_bitmaps() -> DataFrame:
        bitmaps = materialize(
            block_hours.groupBy(run_id.alias("_run"), "hour").agg(
                bit_or(block_bit).alias("_present")
            )
        )
        can_broadcast = (
            is_auto_broadcast_enabled(block_hours.sparkSession)
            and bitmaps.count() <= MAX_BROADCAST_RUNS
        )
        return broadcast(bitmaps) if can_broadcast else bitmaps

    join_condition = (run_id == col("_run")) & (
        block_bit.bitwiseAND(col("_present")) != 0
    )
    return events.join(
        _get_or_compute(tables, "blocks", build_bitmaps), join_condition, how
    ).drop("_run", "_present")


def with_day(events: DataFrame, tables: Tables) -> DataFrame:
    """Add the block's UTC ``day`` and ``hour`` to each event."""
    return with_hour(events, tables).withColumn("day", to_utc_date("hour"))


def with_block_date(events: DataFrame, tables: Tables) -> DataFrame:
    """Add ``block_date``, the store's partition column for events. It is null for events with no matching block."""
    return (
        with_hour(events, tables, keep_all=True)
        .withColumn("block_date", to_utc_date("hour"))
        .drop("hour")
    )


def with_pool_columns(events: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Add the given ``pool_keys`` columns to fact rows, which may be heavily skewed by pool."""
    return join_by_pool(events, tables["pool_keys"].select(POOL_KEY, *columns))


def get_facts_with_pool_columns(tables: Tables, name: str, *columns: str) -> DataFrame:
    """Like :func:`with_pool_columns` for a full fact table. :class:`CachingTables` detects its hot pools only once."""
    events = tables[name]
    pools = tables["pool_keys"].select(POOL_KEY, *columns)
    if is_broadcastable(pools):
        return events.join(pools, POOL_KEY)
    salts = _get_or_compute(tables, name, lambda: hot_key_salts(events, [POOL_KEY]))
    return join_with_salts(events, pools, [POOL_KEY], ["event_id"], salts)


def group_by_pool_and_block(
    events: DataFrame, tables: Tables, name: str, *extra_keys: Column
) -> GroupedData:
    """Group rows of the fact table ``name`` by pool (including its pair and ``fee``), block, and ``extra_keys``.

    The join and the aggregation share one shuffle, in which hot pools are salted by block number.
    """
    salts = _get_or_compute(
        tables, name, lambda: hot_key_salts(tables[name], [POOL_KEY])
    )
    num_partitions = estimate_task_count(events.sparkSession, events.count())
    join_keys = [POOL_KEY, SALT_COLUMN]
    events, pools = salt_join_inputs(
        events,
        tables["pool_keys"].select(POOL_KEY, *PAIR_KEY, "fee"),
        [POOL_KEY],
        ["block_number"],
        salts,
    )
    repartitioned = sort_for_shuffle(events, POOL_KEY, "block_number").repartition(
        num_partitions, *join_keys
    )
    return repartitioned.join(pools, join_keys).groupBy(
        *join_keys, *PAIR_KEY, "fee", "block_number", *extra_keys
    )


def join_by_pool(events: DataFrame, pools: DataFrame, how: str = "inner") -> DataFrame:
    """Join fact rows to a lookup table with one row per pool."""
    return salted_lookup_join(
        events, pools, [POOL_KEY], spread_by=["event_id"], how=how
    )


def join_positions_by_pool(
    positions: DataFrame, pools: DataFrame, tables: Tables
) -> DataFrame:
    """Join rows derived from position updates to a lookup table with a few rows per pool."""
    return salted_lookup_join(
        positions,
        pools,
        [POOL_KEY],
        spread_by=POSITION_KEY,
        census=tables["position_updates"],
    )


def enrich_pool_aggregates(
    aggregates: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    """Add the given ``pool_keys`` columns to rows that are already aggregated."""
    return lookup_join(
        aggregates, tables["pool_keys"].select(POOL_KEY, *columns), [POOL_KEY]
    )


def head_time(tables: Tables) -> Column:
    """Return the head block's time as a scalar subquery. Reports use it instead of wall-clock time."""
    return tables["blocks"].agg(max_by("block_time", "block_number")).scalar()


def get_head_timestamp(tables: Tables) -> int:
    """Return the head block's time in Unix seconds, or 0 if there are no blocks."""
    return (
        tables["blocks"]
        .agg(unix_seconds(max_by("block_time", "block_number")))
        .first()[0]
        or 0
    )


def find_first_block_since(tables: Tables, unix_time: int) -> int:
    """Return the number of the first block at or after ``unix_time``, or ``MAX_BLOCK_BOUND`` if there is none."""
    recent_blocks = BlockRange(tables, since=unix_time)["blocks"].where(
        col("block_time") >= timestamp_lit(unix_time)
    )
    return recent_blocks.agg(
        coalesce(F.min("block_number"), lit(MAX_BLOCK_BOUND))
    ).first()[0]


def filter_blocks_since(tables: Tables, unix_time: int) -> Tables:
    """Filter blocks and events to those at or after ``unix_time``."""
    return BlockRange(
        tables, start=find_first_block_since(tables, unix_time), since=unix_time
    )


def list_fact_tables(tables: Tables) -> list[str]:
    """Return the names of the fact tables present in a backup, store or dictionary."""
    return [name for name in FACT_TABLES if name in tables]


def union_event_keys(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Union the event keys of the named fact tables, with ``table_name`` and the pool key (null if absent)."""

    def select_event_keys(name: str) -> DataFrame:
        pool_expr = (
            POOL_KEY
            if POOL_KEY in FACT_TABLES[name].columns
            else f"CAST(NULL AS string) AS {POOL_KEY}"
        )
        return tables[name].selectExpr(
            f"'{name}' AS table_name", *EVENT_KEY_COLUMNS, pool_expr
        )

    return union_all(*map(select_event_keys, names))


def register_views(version: Version) -> None:
    """Register a store's tables as Spark SQL temporary views, plus an ``event_keys`` view over all fact tables.

    The views are pinned to this version, so a query that joins several of them sees a consistent snapshot.
    Blocks and events also expose ``block_date``, and filtering on it prunes partitions.
    """
    caching_tables = CachingTables(version)
    for name in {*TABLES, *version.parts}:
        spec, parts = version.spec(name), version.parts.get(name, [])
        if spec.dated_by == "block_time":
            unpartitioned = with_block_date(
                version.scan(name, [part for part in parts if not part.partition]),
                caching_tables,
            )
            df = union_all(
                unpartitioned,
                version.scan(name, [part for part in parts if part.partition]),
            )
            df.select(*spec.columns, "block_date").createOrReplaceTempView(name)
        else:
            version[name].createOrReplaceTempView(name)
    union_event_keys(version, FACT_TABLES).createOrReplaceTempView("event_keys")
