"""Read and write indexed web archives (WARC).

An archive directory contains ``records/*.warc.gz`` files and a Parquet ``index`` table with the
``file``, ``offset``, ``length``, ``url``, ``payload_digest``, ``page_id`` and ``record_type`` of every record.
Readers filter the index and fetch only the matching byte ranges, avoiding full file scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha1,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm.arrays import SLICE_BYTES, slice_texts
from tidebook.llm.columns import coalesce_empty
from tidebook.llm.task_files import create_file, generate_file_name, open_file
from tidebook.llm.warc_records import (
    hex_to_base32,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from tidebook.operators.joins import lookup_join, size_aware_lookup_join
from tidebook.session import get_shuffle_partitions, write_scratch
from tidebook.sources.files import qualify_path

IndexEntry = dict[str, Any]

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)

# Selected records that start in the same file split share a range read, unless the gap between them is too large.
_READ_SPLIT_BYTES = 8 * 2**20
_MAX_GAP_BYTES = 64 * 2**10
# Estimated per-row overhead, added to the payload size.
_ROW_BYTES = 2**10
_SALT_BYTES = 2**20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    gzip_level: int = 4,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page to a new directory. The payload is the UTF-8 encoded ``html``, or empty if null.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id``
    is written as a response and the others as revisit records. Rows tied for that ID are all responses, and null
    IDs sort lowest. A page without a URL gets the target URI ``about:blank``; the index keeps the original URLs.
    Empty input produces an empty index. ``captured_at`` defaults to the current time.
    """
    archive_dir = qualify_path(pages.sparkSession, archive_dir)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(rows: Iterator[IndexEntry]) -> Iterator[IndexEntry]:
        for file_index, first_page in enumerate(rows):
            file_name = generate_file_name(file_index, "warc.gz")
            with create_file(f"{archive_dir}/records/{file_name}") as sink:
                offset = sink.write(
                    build_warcinfo_record(file_name, warc_date, gzip_level)
                )
                for page in chain([first_page], rows):
                    length = sink.write(build_page_record(page, warc_date, gzip_level))
                    yield _build_index_entry(page) | {
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length
                    if offset >= file_bytes:
                        break

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        )
        return _to_record_batches(
            write_records(chain.from_iterable(chunks)), _INDEX_SCHEMA
        )

    index = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the record for each row of ``entries``, which can be any subset of the archive's index.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to``, ``payload_bytes`` and
    ``payload``. Revisit records have the original payload's digest and size, but a null ``payload``.
    """
    archive_dir = qualify_path(entries.sparkSession, archive_dir)

    def read_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_entries = pa.Table.from_batches(batches).sort_by("offset").to_pylist()
        with open_file(f"{archive_dir}/records/{split_entries[0]['file']}") as source:
            yield from _to_record_batches(
                _fetch_records(source, split_entries), _RECORDS_SCHEMA
            )

    split_id = expr(f"offset DIV {_READ_SPLIT_BYTES} AS stretch")
    # Index entries are much smaller than their records, so AQE must not coalesce these partitions by size.
    return (
        entries.select("file", "offset", "length", "url", "payload_digest", split_id)
        .repartition(get_shuffle_partitions(entries.sparkSession), "file", "stretch")
        .groupBy("file", "stretch")
        .applyInArrow(read_split, from_arrow_schema(_RECORDS_SCHEMA))
    )


def read_pages(
    spark: SparkSession, archive_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for index entries matching ``condition``, with revisits resolved."""
    index = read_index(spark, archive_dir)
    selected_pages = index.where(condition).select("page_id", "url", "payload_digest")
    responses = index.where("record_type = 'response'").dropDuplicates(
        ["payload_digest"]
    )
    entries = responses.join(
        selected_pages.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = read_records(entries, archive_dir).select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    return lookup_join(selected_pages, payloads, ["payload_digest"]).drop(
        "payload_digest"
    )


def coalesce_ranges(
    entries: list[IndexEntry], max_gap: int = _MAX_GAP_BYTES
) -> list[list[IndexEntry]]:
    """Group offset-sorted entries into range reads, starting a new group at each gap over ``max_gap`` bytes."""
    groups: list[list[IndexEntry]] = []
    for entry in entries:
        if not groups or entry["offset"] - _get_end_offset(groups[-1][-1]) > max_gap:
            groups.append([])
        groups[-1].append(entry)
    return groups


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page a duplicate refers to, and ``is_cited``, which flags a unique original.

    Duplicates are detected by digest. If there are too many digests to broadcast, the payloads are shuffled once,
    and hot keys are salted in proportion to their total size to avoid skew.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("sha1", sha1("payload"))
    max_salts = 8 * get_shuffle_partitions(pages.sparkSession)
    duplicates = write_scratch(
        payloads.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "page_id", "url")
        .agg(
            count("*").alias("rows"),
            F.sum(octet_length("payload") + _ROW_BYTES).alias("bytes"),
        )
        .groupBy("sha1")
        .agg(
            expr("max(struct(page_id, url, rows = 1 AS is_unique)) AS original"),
            F.sum("rows").alias("copies"),
            least(ceil(F.sum("bytes") / _SALT_BYTES), lit(max_salts)).alias("salts"),
        )
        .where("copies > 1")
    )
    # Salt only the top max_salts keys; any other key fills less than an eighth of a partition.
    skewed_keys = (
        duplicates.where("salts > 1")
        .orderBy(desc("salts"), "sha1")
        .select("sha1", "salts")
    )
    hot_keys = broadcast(skewed_keys.limit(max_salts))
    salt = coalesce(pmod(xxhash64("page_id", "url"), "salts"), lit(0)).alias("salt")
    exploded_salts = explode(sequence(lit(0), coalesce("salts", lit(1)) - 1)).alias(
        "salt"
    )
    salted = payloads.join(hot_keys, "sha1", "left").select(*payloads.columns, salt)
    originals = (
        duplicates.drop("salts")
        .join(hot_keys, "sha1", "left")
        .select("sha1", "original", exploded_salts)
    )

    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    is_referenced = (
        is_original
        & col("url").eqNullSafe(col("original.url"))
        & col("original.is_unique")
    )
    joined = size_aware_lookup_join(salted, originals, ["sha1", "salt"], "left").drop(
        "salt"
    )
    return joined.withColumns(
        {"original": when(~is_original, col("original")), "is_cited": is_referenced}
    )


def _build_index_entry(page: IndexEntry) -> IndexEntry:
    record_type = "revisit" if page["original"] else "response"
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": record_type,
        "payload_digest": hex_to_base32(page["sha1"]),
    }


def _get_end_offset(entry: IndexEntry) -> int:
    return entry["offset"] + entry["length"]


def _fetch_records(
    source: pa.NativeFile, entries: list[IndexEntry]
) -> Iterator[IndexEntry]:
    for group in coalesce_ranges(entries):
        start = group[0]["offset"]
        buffer = memoryview(source.read_at(_get_end_offset(group[-1]) - start, start))
        for entry in group:
            record = parse_page_record(
                buffer[entry["offset"] - start : _get_end_offset(entry) - start]
            )
            if record["payload_digest"] != entry["payload_digest"]:
                raise ValueError(
                    f"the index does not match {entry['file']} at offset {entry['offset']}"
                )
            yield record | {"url": entry["url"]}


def _to_record_batches(
    rows: Iterable[IndexEntry], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of a few megabytes each."""
    buffered_rows: list[IndexEntry] = []
    buffered_bytes = 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
