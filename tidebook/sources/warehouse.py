"""Copies of the pool keys and fact tables, bucketed by pool so that repeated per-pool queries avoid a shuffle.

Spark knows that all rows of a pool are in one bucket, so it can aggregate and join these tables by pool one
bucket at a time. However, each bucket is read by a single task, and one pool can account for a third of all events.
Hot pools that would skew a bucket are therefore stored separately as plain Parquet, which can be read in parallel.

The tables grow through incremental *loads*: table partitions that each hold the events of a block range. The latest
blocks get their own load, so that a typical reorg invalidates only that one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from tidebook.config import IndexerConfig
from tidebook.operators.joins import union_all
from tidebook.session import concurrently, get_shuffle_partitions
from tidebook.sources.files import Folder
from tidebook.sources.schemas import POOL_KEY, TABLES
from tidebook.sources.tables import BlockRange, Tables

Query = Callable[[Tables], DataFrame]

# Deleting a block deletes all later ones, so an unchanged fingerprint means nothing up to that block has changed.
_BLOCK_FINGERPRINT_SQL = (
    "concat_ws('/', block_number, block_hash, unix_micros(inserted_at))"
)


class IncrementalLoad(NamedTuple):
    """Metadata for one load: the events since the previous load, up to ``last_block``, and any new pool keys.

    ``rows`` is the total row count, and ``heaviest`` is the largest row count of any bucketed pool.
    """

    name: str
    last_block: int | None
    stamp: str | None
    rows: int
    heaviest: int


class PoolWarehouse:
    """A warehouse snapshot as of opening. Each table is split into ``ordinary`` (bucketed) and ``busy`` (hot) pools."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = Folder(spark, folder)
        self._version = _get_latest_version(self._files)
        if not self._version:
            raise FileNotFoundError(
                f"there is no finished warehouse at {self._files.root}"
            )
        layout = json.loads(self._files.read_text(f"layouts/{self._version}.json"))
        self._loader = _Loader(
            spark,
            self._files,
            layout["facts"],
            layout["buckets"],
            layout["reorg_depth"],
        )
        self.loads = [IncrementalLoad(*load) for load in layout["loads"]]
        self.busy = {
            name: self._loader.read("busy", name, self.loads)
            for name in self._loader.names
        }
        self.ordinary = {
            name: self._loader.open_buckets(name, self.loads)
            for name in self._loader.names
        }

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return _get_latest_version(Folder(spark, folder)) > 0

    @classmethod
    def write(
        cls,
        tables: Tables,
        folder: str,
        facts: Sequence[str],
        buckets: int | None = None,
        reorg_depth: int = IndexerConfig.usual_reorg_depth,
    ) -> PoolWarehouse:
        """Write the pool keys and the named ``facts`` to a new folder. Defaults to one bucket per shuffle partition."""
        spark = tables["pool_keys"].sparkSession
        files = Folder(spark, folder)
        if files.names_in(""):
            raise FileExistsError(f"{files.root} is not empty")
        loader = _Loader(
            spark,
            files,
            list(facts),
            buckets or get_shuffle_partitions(spark),
            reorg_depth,
        )
        loader.publish(1, loader.extend([], tables))
        return cls(spark, folder)

    def update(self, tables: Tables) -> PoolWarehouse:
        """Drop loads invalidated by a reorg, append the blocks after the remaining loads, and open the new version.

        Older events are neither read nor written unless a pool may have grown to fill a whole bucket. That triggers a
        full rewrite, which separates the pools that are now hot. No files are deleted, so open snapshots stay readable.
        """
        last_blocks = [load.last_block for load in self.loads if load.stamp]
        blocks = BlockRange(tables, start=min(last_blocks, default=None))[
            "blocks"
        ].where(col("block_number").isin(last_blocks))
        fingerprints = {
            fingerprint
            for (fingerprint,) in blocks.selectExpr(_BLOCK_FINGERPRINT_SQL).collect()
        }
        loads = self._loader.extend(
            list(takewhile(lambda load: load.stamp in fingerprints, self.loads)), tables
        )
        if self._loader.buckets * sum(load.heaviest for load in loads) > sum(
            load.rows for load in loads
        ):
            loads = self._loader.extend([], tables)
        self._loader.publish(self._version + 1, loads)
        return PoolWarehouse(self._loader.spark, self._files.root)

    def by_pool(self, query: Query, for_busy: Query | None = None) -> DataFrame:
        """Run a query on bucketed and hot pools and union the results. It must process each pool independently.

        If it joins events by pool, pass ``for_busy``: a skew-aware variant that spreads each pool over many tasks.
        """
        return union_all(query(self.ordinary), (for_busy or query)(self.busy))


def _get_latest_version(files: Folder) -> int:
    names = (name for name in files.names_in("layouts") if name.endswith(".json"))
    return max((int(name.removesuffix(".json")) for name in names), default=0)


def _after(
    loads: list[IncrementalLoad], tables: Tables, end: int | None = None
) -> Tables:
    return BlockRange(tables, loads[-1].last_block + 1 if loads else None, end)


def _count_rows_by_pool(tables: Sequence[DataFrame]) -> DataFrame:
    return union_all(*(df.select(POOL_KEY) for df in tables)).groupBy(POOL_KEY).count()


class _Loader(NamedTuple):
    """Writes and reads the incremental loads of one warehouse."""

    spark: SparkSession
    files: Folder
    facts: list[str]
    buckets: int
    reorg_depth: int

    @property
    def names(self) -> list[str]:
        return ["pool_keys", *self.facts]

    def publish(self, version: int, loads: list[IncrementalLoad]) -> None:
        """Publish a write-once layout version. Readers see only the loads it lists, so partial loads are harmless."""
        layout = {
            "facts": self.facts,
            "buckets": self.buckets,
            "reorg_depth": self.reorg_depth,
            "loads": loads,
        }
        self.files.publish_text(f"layouts/{version}.json", json.dumps(layout))

    def extend(
        self, loads: list[IncrementalLoad], tables: Tables
    ) -> list[IncrementalLoad]:
        """Write the data not yet in ``loads`` and return all loads. The initial load determines the hot pools."""
        load_id = uuid.uuid4().hex
        hot_pools_path = self._path(
            "busy", "pools", loads[0].name if loads else load_id
        )
        if not loads:
            counts = _count_rows_by_pool([tables[table] for table in self.names])
            # Each hot pool would fill over half a bucket, so there are fewer than two per bucket.
            is_hot = (
                2 * self.buckets * col("count") > counts.agg(F.sum("count")).scalar()
            )
            counts.where(is_hot).select(POOL_KEY).write.parquet(hot_pools_path)
        hot_pools = broadcast(
            self.spark.read.schema(f"{POOL_KEY} string").parquet(hot_pools_path)
        )

        blocks = _after(loads, tables)["blocks"].selectExpr(
            "block_number", f"{_BLOCK_FINGERPRINT_SQL} AS stamp"
        )
        max_block = F.max(struct("block_number", "stamp"))
        if not (head := blocks.agg(max_block).first()[0]):
            head = (loads[-1].last_block, loads[-1].stamp) if loads else (None, None)
        elif (
            confirmed_head := blocks.where(
                col("block_number") < head[0] - self.reorg_depth
            )
            .agg(max_block)
            .first()[0]
        ):
            stats = self._write(
                load_id, self._new_rows(loads, tables, confirmed_head[0] + 1), hot_pools
            )
            loads = [*loads, IncrementalLoad(load_id, *confirmed_head, *stats)]
            load_id = uuid.uuid4().hex
        return [
            *loads,
            IncrementalLoad(
                load_id,
                *head,
                *self._write(load_id, self._new_rows(loads, tables), hot_pools),
            ),
        ]

    def read(
        self, pool_group: str, table: str, loads: list[IncrementalLoad]
    ) -> DataFrame:
        spec = TABLES[table]
        paths = (self._path(pool_group, table, load.name) for load in loads)
        return self.spark.read.schema(spec.ddl).parquet(*paths).select(*spec.columns)

    def open_buckets(self, table: str, loads: list[IncrementalLoad]) -> DataFrame:
        """Register and read a bucketed table. Bucket metadata is only in the catalog, which may be session-scoped."""
        catalog_table = f"{table}_{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.files.root}/{loads[-1].name}').hex}"
        location = f"{self.files.root}/ordinary/{table}".replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_table} ({TABLES[table].ddl}, load_id string) USING parquet"
            f" PARTITIONED BY (load_id) CLUSTERED BY ({POOL_KEY}) SORTED BY ({POOL_KEY}) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        partitions = " ".join(f"PARTITION (load_id = '{load.name}')" for load in loads)
        self.spark.sql(f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {partitions}")
        return self.spark.table(catalog_table).select(*TABLES[table].columns)

    def _path(self, pool_group: str, table: str, load_id: str) -> str:
        return f"{self.files.root}/{pool_group}/{table}/load_id={load_id}"

    def _new_rows(
        self, loads: list[IncrementalLoad], tables: Tables, end: int | None = None
    ) -> dict[str, DataFrame]:
        pool_keys = tables["pool_keys"]
        events = _after(loads, tables, end)
        if loads:
            existing_keys = union_all(
                *(
                    self.read(pool_group, "pool_keys", loads)
                    for pool_group in ("ordinary", "busy")
                )
            )
            pool_keys = pool_keys.join(existing_keys, POOL_KEY, "left_anti")
        return {
            "pool_keys": pool_keys,
            **{table: events[table] for table in self.facts},
        }

    def _write(
        self, load_id: str, new_rows: dict[str, DataFrame], hot_pools: DataFrame
    ) -> tuple[int, int]:
        """Write a load, and return its total row count and the largest row count of any bucketed pool."""

        def write_bucketed(table: str) -> None:
            df = (
                new_rows[table]
                .join(hot_pools, POOL_KEY, "left_anti")
                .repartition(self.buckets, POOL_KEY)
            )
            writer = (
                df.write.format("parquet")
                .bucketBy(self.buckets, POOL_KEY)
                .sortBy(POOL_KEY)
            )
            # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
            writer.option("path", self._path("ordinary", table, load_id)).saveAsTable(
                f"{table}_{load_id}"
            )
            self.spark.sql(f"DROP TABLE {table}_{load_id}")

        def write_hot_pools(table: str) -> None:
            new_rows[table].join(hot_pools, POOL_KEY, "left_semi").write.parquet(
                self._path("busy", table, load_id)
            )

        counts = _count_rows_by_pool(list(new_rows.values())).join(
            hot_pools.withColumn("is_busy", lit(True)), POOL_KEY, "left"
        )
        stats = counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(IF(is_busy, 0, count)), 0)"
        )
        writes = (
            partial(write, table)
            for write in (write_bucketed, write_hot_pools)
            for table in new_rows
        )
        return concurrently(self.spark, stats.first, *writes)[0]
