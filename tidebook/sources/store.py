"""Partitioned Parquet tables with atomic multi-table commits.

Each indexer batch updates about twenty tables and the cursor. Spark can overwrite individual partitions,
but not atomically across tables, and not safely with concurrent readers. To support both:

* every write goes to a new Hive-style directory: ``<table>/write_id=<id>/<day or bucket>=<value>``;
* a versioned JSON manifest lists each table's partition directories (*parts*). Publishing the next manifest
  commits the changes. Overwriting a partition replaces its directories in the manifest;
* truncating a table drops the parts past the cutoff. A part that spans the cutoff is filtered on read.

A store supports one writer process at a time and any number of readers.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tidebook.functions.times import DAY, to_utc_date, timestamp_lit
from tidebook.operators.joins import union_all
from tidebook.operators.shuffles import (
    pack_columns,
    sort_for_shuffle,
    get_string_columns,
    unpack_columns,
)
from tidebook.session import new_scratch_path
from tidebook.sources.files import Folder, qualify_path
from tidebook.sources.schemas import TABLES, TableSpec

# Initial bucket count for hash-partitioned tables. Compaction adds buckets as a table grows.
MIN_BUCKETS = 8
DEFAULT_RETENTION = timedelta(days=1)

_FORMAT_VERSION = 2
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TablePart:
    """A directory of Parquet files in a table. ``low``, ``high`` and ``end`` are values of its ``grows_by`` column.

    Attributes:
        path: path relative to the store root, or the absolute URI of external files read in place.
        partition: the partition value (date or bucket); ``None`` if unpartitioned.
        size: size in bytes; ``None`` for external files.
        low, high: inclusive lower and upper bounds, if known.
        end: truncation cutoff; rows at or above it are logically deleted.
    """

    path: str
    partition: str | None = None
    size: int | None = None
    low: int | None = None
    high: int | None = None
    end: int | None = None

    def within(self, low: int | None, high: int | None) -> TablePart:
        """Return a copy with its bounds intersected with ``[low, high]``."""
        lower_bounds = {self.low, low} - {None}
        upper_bounds = {self.high, high} - {None}
        return replace(
            self,
            low=max(lower_bounds, default=None),
            high=min(upper_bounds, default=None),
        )

    def lies_before(self, start: int) -> bool:
        return self.high is not None and self.high < start

    def lies_from(self, start: int) -> bool:
        return self.low is not None and self.low >= start


class Version:
    """A snapshot of a store's tables and small metadata ``properties`` as of one commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parts: dict[str, list[TablePart]],
        properties: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.parts = parts
        self.properties = properties

    def __contains__(self, name: str) -> bool:
        return name in self.parts

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def spec(self, name: str) -> TableSpec:
        stored_spec = self.properties.get(f"spec/{name}")
        return TableSpec(**stored_spec) if stored_spec else TABLES[name]

    def buckets(self, name: str) -> int:
        return self.properties.get(f"buckets/{name}", MIN_BUCKETS)

    def read(
        self, name: str, start: int | None = None, since: int | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to ``grows_by >= start``. A table that was never written is empty.

        ``since`` is the earliest Unix time of interest, which lets Spark prune earlier date partitions.
        """
        spec, partition_filters = self.spec(name), []
        if spec.dated_by == spec.grows_by and since is None:
            since = start
        if spec.dated_by and since is not None:
            partition_filters.append(
                col(spec.partition_column) >= to_utc_date(timestamp_lit(since))
            )
        rows = self.scan(
            name, self._parts_from(name, start), *partition_filters
        ).select(*spec.columns)
        return (
            rows
            if start is None
            else rows.where(f"{spec.grows_by} >= {_bound_to_sql(spec, start)}")
        )

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions and any unpartitioned parts, i.e. the rows an overwrite would replace."""
        return self.scan(name, self._parts_in(name, partitions)).select(
            *self.spec(name).columns
        )

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, scanning only their partitions. ``keys`` is evaluated twice."""
        return self.read_partitions(name, self.partitions_of(name, keys)).join(
            keys, keys.columns, "left_semi"
        )

    def partitions_of(self, name: str, keys: DataFrame) -> set[str]:
        """Return the distinct partition values (dates or buckets) that ``keys`` map to."""
        partition_value = coalesce(
            self._partition(name).cast("string"), lit(_NULL_PARTITION)
        )
        return {row[0] for row in keys.select(partition_value).distinct().collect()}

    def with_partition(self, name: str, rows: DataFrame) -> DataFrame:
        """Add the partition column to rows already clustered by it, so that writing them skips the rebalance."""
        return rows.withColumn(self.spec(name).partition_column, self._partition(name))

    def may_hold(self, name: str, start: int) -> bool:
        """Return whether the table may have rows with ``grows_by >= start``, based only on the manifest."""
        return bool(self._parts_from(name, start))

    def paths(self) -> set[str]:
        return {part.path for parts in self.parts.values() for part in parts}

    def scan(
        self, name: str, parts: list[TablePart], *partition_filters: Column
    ) -> DataFrame:
        """Read the given parts. For partitioned ones, include the partition column and apply ``partition_filters``."""
        spec, scans = self.spec(name), []
        if not parts:
            return self.spark.sql(
                f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{spec.ddl}>) AS row) WHERE FALSE"
            )
        location_groups: dict[tuple[bool, int | None], list[str]] = {}
        for part in parts:
            location = part.path if ":" in part.path else f"{self.root}/{part.path}"
            location_groups.setdefault(
                (part.partition is not None, part.end), []
            ).append(location)
        for (is_partitioned, end), locations in location_groups.items():
            if is_partitioned:
                ddl = f"{spec.ddl}, write_id string, {spec.partition_column} {'date' if spec.dated_by else 'int'}"
                scan = (
                    self.spark.read.schema(ddl)
                    .option("basePath", f"{self.root}/data/{name}")
                    .parquet(*locations)
                )
                for condition in partition_filters:
                    scan = scan.where(condition)
            else:
                scan = self.spark.read.schema(spec.ddl).parquet(*locations)
            if end is not None:
                scan = scan.where(
                    f"{spec.grows_by} IS NULL OR {spec.grows_by} < {_bound_to_sql(spec, end)}"
                )
            scans.append(scan)
        return union_all(*scans)

    def _parts_from(self, name: str, start: int | None) -> list[TablePart]:
        return [
            part
            for part in self.parts.get(name, [])
            if start is None or not part.lies_before(start)
        ]

    def _parts_in(self, name: str, partitions: Collection[str]) -> list[TablePart]:
        return [
            part
            for part in self.parts.get(name, [])
            if part.partition is None or part.partition in partitions
        ]

    def _partition(self, name: str) -> Column:
        spec = self.spec(name)
        return (
            to_utc_date(spec.dated_by)
            if spec.dated_by
            else pmod(xxhash64(*spec.hashed_by), self.buckets(name))
        )


def _bound_to_sql(spec: TableSpec, value: int) -> str:
    """Convert a ``grows_by`` value to a SQL expression. Timestamps are given in Unix seconds."""
    return (
        f"timestamp_seconds({value})"
        if spec.columns[spec.grows_by] == "timestamp"
        else str(value)
    )


def _rebalance_by_partition(rows: DataFrame, spec: TableSpec) -> DataFrame:
    string_columns = get_string_columns(rows)
    packed_rows = pack_columns(rows, string_columns)
    if len(spec.key) > 1:
        packed_rows = sort_for_shuffle(packed_rows, *spec.key)
    return unpack_columns(
        packed_rows.hint("rebalance", spec.partition_column), string_columns
    )


def _get_sort_columns(spec: TableSpec) -> list[str]:
    """Return the sort order: by block for events, otherwise by key so that pool or pair rows compress well."""
    if not spec.partition_column and not spec.grows_by:
        return []
    sort_columns = spec.key if spec.grows_by in (None, *spec.key) else [spec.grows_by]
    return list(filter(None, [spec.partition_column, *sort_columns]))


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged for a table. They are deleted when the transaction ends unless they were added to the table."""

    version: Version
    name: str
    parts: list[TablePart]

    @property
    def rows(self) -> DataFrame:
        return self.version.scan(self.name, self.parts).select(
            *self.version.spec(self.name).columns
        )


class Transaction(Version):
    """An uncommitted version. It reads its own writes, and different tables may be written concurrently."""

    def __init__(self, base: Version) -> None:
        super().__init__(base.spark, base.root, dict(base.parts), dict(base.properties))
        self.written: list[str] = []
        self._base = base
        self._folder = Folder(base.spark, base.root)

    def frozen(self) -> Version:
        """Return a snapshot that is unaffected by later writes in this transaction."""
        return Version(self.spark, self.root, dict(self.parts), dict(self.properties))

    def changed_tables(self) -> list[str]:
        return [
            name
            for name, parts in self.parts.items()
            if parts != self._base.parts.get(name)
        ]

    def write(
        self, label: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        """Write rows of any schema to a new directory and return its path relative to the store root."""
        path = f"data/{label}/write_id={uuid.uuid4().hex}"
        self.written.append(path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        # Snappy has no entropy coding, so hex and decimal strings would take twice the space.
        writer.parquet(
            f"{self.root}/{path}", partitionBy=partition_by, compression="zstd"
        )
        return path

    def set_aside(
        self, label: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize rows to temporary files for reuse. The files are deleted when the transaction ends."""
        path = self.write(label, rows, partition_by=partition_by)
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{path}")

    def stage(self, name: str, rows: DataFrame) -> StagedWrite:
        """Stage rows using the table's schema and partitioning.

        Rows are first rebalanced by partition to avoid small files, unless they already have the partition column.
        """
        spec = self.spec(name)
        cast_exprs = [
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in spec.columns.items()
        ]
        if (
            partition_column := spec.partition_column
        ) and partition_column not in rows.columns:
            rows = _rebalance_by_partition(
                self.with_partition(name, rows).selectExpr(
                    *cast_exprs, partition_column
                ),
                spec,
            )
        else:
            rows = rows.selectExpr(*cast_exprs, *filter(None, [partition_column]))
        if sort_columns := _get_sort_columns(spec):
            rows = rows.sortWithinPartitions(*sort_columns)
        path = self.write(name, rows, partition_by=partition_column)
        if not partition_column:
            return StagedWrite(
                self, name, [TablePart(path, size=self._folder.size(path))]
            )
        folders = sorted(
            f"{path}/{folder}"
            for folder in self._folder.names_in(path)
            if folder.startswith(partition_column)
        )
        self.written.extend(folders)
        return StagedWrite(
            self, name, [self._describe(spec, folder) for folder in folders]
        )

    def _describe(self, spec: TableSpec, folder: str) -> TablePart:
        part = TablePart(folder, folder.rpartition("=")[2], self._folder.size(folder))
        if (
            spec.hashed_by
            or spec.dated_by != spec.grows_by
            or part.partition == _NULL_PARTITION
        ):
            return part
        day_start = (date.fromisoformat(part.partition) - date(1970, 1, 1)).days * DAY
        return part.within(day_start, day_start + DAY - 1)

    def create(self, name: str, spec: TableSpec | None = None) -> None:
        """Create an empty table if it does not exist. Pass ``spec`` to register a table not defined in ``TABLES``."""
        self.parts.setdefault(name, [])
        if spec:
            self.properties[f"spec/{name}"] = json.loads(json.dumps(asdict(spec)))

    def attach(self, name: str, path: str) -> None:
        """Initialize a table from external Parquet files, which are read in place and never modified."""
        self.parts[name] = [TablePart(qualify_path(self.spark, path))]

    def replace(self, name: str, rows: DataFrame) -> None:
        self.parts[name] = self.stage(name, rows).parts

    def append(
        self,
        name: str,
        rows: DataFrame | StagedWrite,
        low: int | None = None,
        high: int | None = None,
    ) -> None:
        """Append rows. Passing bounds for their ``grows_by`` column enables data skipping in reads and deletes."""
        staged = rows if isinstance(rows, StagedWrite) else self.stage(name, rows)
        self.parts[name] = [
            *self.parts.get(name, []),
            *(part.within(low, high) for part in staged.parts),
        ]

    def drop_parts(self, name: str, parts: Collection[TablePart]) -> None:
        parts_to_drop = set(parts)
        self.parts[name] = [
            part for part in self.parts.get(name, []) if part not in parts_to_drop
        ]

    def truncate(self, name: str, start: int) -> None:
        """Delete rows with ``grows_by >= start`` without rewriting any files."""
        retained_parts = (
            part for part in self.parts.get(name, []) if not part.lies_from(start)
        )
        new_bounds = {"end": start, "high": start - 1}
        self.parts[name] = [
            part if part.lies_before(start) else replace(part, **new_bounds)
            for part in retained_parts
        ]

    def replace_from(
        self, name: str, start: int, rows: DataFrame | StagedWrite
    ) -> None:
        """Replace rows with ``grows_by >= start`` without rewriting earlier rows."""
        self.truncate(name, start)
        self.append(name, rows, low=start)

    def overwrite(
        self, name: str, partitions: Collection[str], rows: DataFrame | StagedWrite
    ) -> StagedWrite:
        """Overwrite the given partitions with ``rows``, which must belong to them. Other partitions are unchanged."""
        if not partitions:
            rows = StagedWrite(self, name, [])
        staged = rows if isinstance(rows, StagedWrite) else self.stage(name, rows)
        self.drop_parts(name, self._parts_in(name, partitions) if partitions else [])
        self.append(name, staged)
        return staged

    def replace_keys(self, name: str, keys: DataFrame, rows: DataFrame) -> StagedWrite:
        """Delete the rows matching ``keys`` and insert ``rows``, overwriting the affected partitions.

        ``rows`` must also match ``keys``. ``keys`` must contain only key columns, including those that
        determine the partition, and is evaluated twice.
        """
        partitions = self.partitions_of(name, keys)
        unmatched_rows = self.read_partitions(name, partitions).join(
            keys, keys.columns, "left_anti"
        )
        return self.overwrite(name, partitions, union_all(unmatched_rows, rows))

    def rehash(self, name: str, num_buckets: int) -> None:
        """Rewrite a hash-partitioned table with a new bucket count."""
        self.properties[f"buckets/{name}"] = num_buckets
        self.replace(name, self[name])


class Store:
    """A directory of versioned tables. ``current`` is the latest version as of opening or this instance's last commit.

    A superseded version remains readable for ``retention``, regardless of how many commits follow.
    """

    def __init__(
        self, spark: SparkSession, root: str, retention: timedelta = DEFAULT_RETENTION
    ) -> None:
        self.spark = spark
        self.retention = retention
        self._folder = Folder(spark, root)
        self.root = self._folder.root
        self.version = max(self._version_numbers(), default=0)
        self.current = self._load(self.version)
        # Paths written by this instance and when each was superseded. It never deletes files it did not write.
        self._own_files: dict[str, float | None] = {}
        self._committing = threading.Lock()

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, retention: timedelta = DEFAULT_RETENTION
    ) -> Store:
        """Open an existing store. Raise if it has no commits, so a mistyped path is not treated as an empty store."""
        store = cls(spark, root, retention)
        if not store.version:
            raise FileNotFoundError(f"there is no store at {store.root}")
        return store

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def __contains__(self, name: str) -> bool:
        return name in self.current

    def __getitem__(self, name: str) -> DataFrame:
        return self.current[name]

    def leftovers(self) -> list[str]:
        """List orphaned directories that no retained version references. Call only when no writer is active."""
        referenced_paths: set[str] = set()
        for version_number in sorted(self._version_numbers(), reverse=True):
            referenced_paths |= self._load(version_number).paths()
            if self._has_expired(
                self._folder.modified_at(_manifest_path(version_number))
            ):
                break

        def list_children(folders: Collection[str]) -> set[str]:
            return {
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names_in(folder)
            }

        write_paths = list_children(list_children(["data"]))
        parent_paths = _include_parent_paths(referenced_paths) - referenced_paths
        orphaned_paths = (
            write_paths - parent_paths | list_children(write_paths & parent_paths)
        ) - referenced_paths
        return [f"{self.root}/{path}" for path in sorted(orphaned_paths)]

    def _version_numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.names_in("versions")
            if name.endswith(".json")
        ]

    def _load(self, version_number: int) -> Version:
        if not version_number:
            return Version(self.spark, self.root, {}, {})
        manifest = json.loads(self._folder.read_text(_manifest_path(version_number)))
        if manifest.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"another release wrote {self.root}; export the store with that one, and restore it"
            )
        parts = {
            name: [TablePart(**part) for part in entries]
            for name, entries in manifest["tables"].items()
        }
        return Version(self.spark, self.root, parts, manifest["properties"])

    @contextmanager
    def transaction(self, base: Version | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the body raises.

        The transaction reads from ``base``, which defaults to the current version. Concurrent transactions
        must modify different tables and properties; otherwise the later commit fails.
        """
        base = base or self.current
        txn = Transaction(base)
        try:
            yield txn
        except Exception:
            self._remove(txn.written)
            raise
        with self._committing:
            if txn.parts != base.parts or txn.properties != base.properties:
                parts = _rebase_changes(base.parts, txn.parts, self.current.parts)
                properties = _rebase_changes(
                    base.properties, txn.properties, self.current.properties
                )
                self._commit(Version(self.spark, self.root, parts, properties))
            self._tidy(txn.written)

    def _commit(self, version: Version) -> None:
        manifest = {
            "format": _FORMAT_VERSION,
            "tables": version.parts,
            "properties": version.properties,
        }
        manifest_path = _manifest_path(self.version + 1)
        try:
            self._folder.publish_text(manifest_path, json.dumps(manifest, default=vars))
        except FileExistsError as exc:
            raise RuntimeError(f"another writer has committed to {self.root}") from exc
        self.version += 1
        self.current = version
        self._own_files[manifest_path] = None

    def _tidy(self, written_paths: list[str]) -> None:
        referenced_paths = {
            *_include_parent_paths(self.current.paths()),
            _manifest_path(self.version),
        }
        self._remove([path for path in written_paths if path not in referenced_paths])
        self._own_files.update(
            dict.fromkeys(referenced_paths.intersection(written_paths))
        )
        superseded = {
            path: superseded_at or time.time()
            for path, superseded_at in self._own_files.items()
            if path not in referenced_paths
        }
        self._own_files.update(superseded)
        for path, superseded_at in superseded.items():
            if self._has_expired(superseded_at):
                self._remove([path])
                del self._own_files[path]

    def _has_expired(self, superseded_at: float) -> bool:
        return time.time() - superseded_at >= self.retention.total_seconds()

    def _remove(self, owned_paths: list[str]) -> None:
        for path in owned_paths:
            self._folder.remove(path)


def _include_parent_paths(paths: set[str]) -> set[str]:
    """Return the paths and their parents, since a write directory is in use while any of its partitions is."""
    return paths | {path.rpartition("/")[0] for path in paths}


def _rebase_changes(
    base: dict[str, Any], updated: dict[str, Any], current: dict[str, Any]
) -> dict[str, Any]:
    """Return ``current`` with the diff from ``base`` to ``updated`` applied. Raise on a write conflict."""
    changed_names = {
        name for name in {*base, *updated} if base.get(name) != updated.get(name)
    }
    if conflicts := sorted(
        name for name in changed_names if base.get(name) != current.get(name)
    ):
        raise RuntimeError(f"another transaction has changed {', '.join(conflicts)}")
    unchanged = {
        name: value for name, value in current.items() if name not in changed_names
    }
    return unchanged | {
        name: value for name, value in updated.items() if name in changed_names
    }


def _manifest_path(version: int) -> str:
    return f"versions/{version:012d}.json"
