"""A Structured Streaming source for recorded messages that uses ``seq`` as the offset.

Spark's file source tracks whole files, so a large file is a single batch and a run cannot stop partway through it.
This source defines a batch as a range of sequence numbers. The checkpoint records the last sequence number read,
so a run can stop at any message and files can be compacted or renamed between runs.

Offset ranges are planned from Parquet footers alone. Each row group that overlaps a range is read by one task.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.sources.files import Folder, qualify_path
from tidebook.sources.schemas import TABLES
from tidebook.sources.tables import BYTES_PER_BATCH

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1
# Keep Arrow batches small because a single message can contain hundreds of logs.
_MESSAGE_BATCH_SIZE = 1024

# Pickle this module by value so that Spark's planner and tasks do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class MessageLog:
    """A Parquet file or directory of messages on a file system accessible to Arrow.

    Rows may be in any order, but newly added files must contain higher sequence numbers: messages below the
    current offset are skipped. If files can arrive out of order, read the directory with ``read_stream`` instead.
    """

    spark: SparkSession
    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def stream(
        self,
        checkpoint_dir: str,
        after_seq: int | None = None,
        until_seq: int | None = None,
    ) -> DataFrame:
        """Stream messages with ``after_seq < seq <= until_seq`` for the query checkpointed at ``checkpoint_dir``."""
        self.spark.dataSource.register(_MessageSource)
        bounds = {
            "after": after_seq,
            "until": until_seq,
            "position": self._position(checkpoint_dir),
        }
        reader = self.spark.readStream.format(_MessageSource.name()).schema(
            TABLES["stream_messages"].ddl
        )
        options = {name: value for name, value in bounds.items() if value is not None}
        return reader.load(
            qualify_path(self.spark, self.path),
            bytes_per_batch=self.bytes_per_batch,
            **options,
        )

    def _position(self, checkpoint_dir: str) -> int | None:
        """Read the end offset of the last planned batch, since Spark does not pass it to a restarted source."""
        folder = Folder(self.spark, checkpoint_dir)
        batch_ids = [int(name) for name in folder.names_in("offsets") if name.isdigit()]
        return (
            json.loads(folder.read_text(f"offsets/{max(batch_ids)}").splitlines()[-1])[
                "seq"
            ]
            if batch_ids
            else None
        )


@dataclass
class _RowGroup(InputPartition):
    """An input partition for the messages with ``low <= seq <= high`` in a row group of ``size`` compressed bytes."""

    path: str
    number: int
    low: int
    high: int
    size: int

    def bytes_within(self, after_seq: int, until_seq: int) -> float:
        overlap = min(until_seq, self.high) - max(after_seq + 1, self.low) + 1
        return self.size * max(overlap, 0) / (self.high - self.low + 1)


class _MessageSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tidebook_messages"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _MessageReader(to_arrow_schema(schema), self.options)


class _MessageReader(DataSourceStreamReader):
    def __init__(self, schema: pa.Schema, options: dict[str, str]) -> None:
        self._schema, self._uri = schema, options["path"]
        self._bytes_per_batch = int(options["bytes_per_batch"])
        self._after = int(options.get("after", _BEFORE_ALL))
        self._until = int(options.get("until", _AFTER_ALL))
        self._position = int(options.get("position", self._after))
        self._footers: dict[str, list[_RowGroup]] = {}

    def initialOffset(self) -> dict:
        return {"seq": self._after}

    def latestOffset(self) -> dict:
        """Advance by about ``bytes_per_batch`` bytes, assuming messages are uniformly distributed in each row group."""
        start = self._position
        pending = [
            group
            for group in self._row_groups()
            if group.bytes_within(start, self._until)
        ]
        if pending:
            offsets = range(
                max(min(group.low for group in pending), start + 1),
                max(group.high for group in pending),
            )
            end_index = bisect_left(
                offsets,
                self._bytes_per_batch,
                key=lambda end: sum(
                    group.bytes_within(start, end) for group in pending
                ),
            )
            self._position = min(offsets.start + end_index, self._until)
        return {"seq": self._position}

    def partitions(self, start: dict, end: dict) -> list[_RowGroup]:
        overlapping = (
            group
            for group in self._row_groups()
            if group.bytes_within(start["seq"], end["seq"])
        )
        return [
            _RowGroup(
                group.path, group.number, start["seq"] + 1, end["seq"], group.size
            )
            for group in overlapping
        ]

    def read(self, partition: _RowGroup) -> Iterator[pa.RecordBatch]:
        fs, _ = _resolve_filesystem(self._uri)
        with pq.ParquetFile(
            partition.path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as file:
            for batch in file.iter_batches(
                _MESSAGE_BATCH_SIZE, [partition.number], self._schema.names
            ):
                seqs = batch["seq"].to_numpy()
                if (
                    in_range := (partition.low <= seqs) & (seqs <= partition.high)
                ).any():
                    yield batch.filter(in_range).cast(self._schema)

    def _row_groups(self) -> list[_RowGroup]:
        fs, root = _resolve_filesystem(self._uri)
        paths = ds.dataset(root, self._schema, format="parquet", filesystem=fs).files
        self._footers = {
            path: self._footers.get(path) or list(_read_row_group_metadata(fs, path))
            for path in paths
        }
        return [group for groups in self._footers.values() for group in groups]


def _read_row_group_metadata(fs: FileSystem, path: str) -> Iterator[_RowGroup]:
    with pq.ParquetFile(path, filesystem=fs) as file:
        for index, group in enumerate(
            map(file.metadata.row_group, range(file.num_row_groups))
        ):
            if not group.num_rows:
                continue
            columns = {
                column.path_in_schema: column
                for column in map(group.column, range(group.num_columns))
            }
            if (statistics := columns["seq"].statistics) and statistics.has_min_max:
                low, high = statistics.min, statistics.max
            else:
                low, high = (
                    pc.min_max(file.read_row_group(index, ["seq"])["seq"])
                    .as_py()
                    .values()
                )
            yield _RowGroup(
                path,
                index,
                low,
                high,
                sum(column.total_compressed_size for column in columns.values()),
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
