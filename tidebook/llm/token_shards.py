"""Read and write a tokenized corpus as binary shards of compressed byte or bit planes (see ``plane_files``).

A corpus directory contains ``shards/*.planes`` files and a Parquet ``manifest`` table that lists each shard
with its global token offset. The manifest is written last and is the source of truth for the set of shards.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit
from tokenizers import Tokenizer

from tidebook.llm.arrays import SLICE_BYTES, pack_bytes, slice_by_size, slice_texts
from tidebook.llm.columns import coalesce_empty
from tidebook.llm.pieces import PieceEncoder, broadcast_encoder
from tidebook.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from tidebook.llm.task_files import create_file, generate_file_name, open_file
from tidebook.session import get_shuffle_partitions
from tidebook.sources.files import qualify_path

_SHARDS_SCHEMA = (
    "file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_shards(
    documents: DataFrame,
    corpus_dir: str,
    tokenizer_file: Path | str,
    *,
    end_id: int = 0,
    block_ids: int = 2**16,
    plane_bits: int = 8,
    shard_ids: int = 2**28,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token IDs to a new directory in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; no special tokens are added. Token IDs use the smallest
    byte width that fits the vocabulary. A shard rolls over at the first document boundary once it has
    ``shard_ids`` tokens.

    Null or empty text is encoded as ``end_id`` alone. Rows with a null ``doc_id`` sort first. Rows with a
    duplicate ``doc_id`` are all written, ordered by text. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    corpus_dir, tokenizer_json = qualify_path(spark, corpus_dir), Path(
        tokenizer_file
    ).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = PlaneLayout(
        block_ids, max(1, -(-max_token_id.bit_length() // 8)), plane_bits
    )
    get_encoder = broadcast_encoder(spark, tokenizer_json, _LibraryEncoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        for shard_index, first_chunk in enumerate(chunks):
            file_name = generate_file_name(shard_index, "planes")
            with create_file(f"{corpus_dir}/shards/{file_name}") as sink:
                writer = PlaneWriter(sink, layout)
                for chunk in chain([first_chunk], chunks):
                    token_ids, offsets = get_encoder().encode(chunk["text"])
                    writer.append(
                        chunk["doc_id"],
                        np.insert(token_ids, offsets[1:], end_id),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_tokens >= shard_ids:
                        break
                written_docs = writer.finish()
            yield _build_shard_metadata(file_name, written_docs)

    # Include a text prefix in the range partitioning key so that a skewed doc_id is still spread across shards.
    sorted_df = documents.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )
    sorted_df = sorted_df.repartitionByRange(
        "doc_id", left("text", lit(32))
    ).sortWithinPartitions("doc_id", "text")
    # This unpartitioned window only processes one row per shard.
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shards = sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA)
    manifest = shards.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    )
    manifest.write.parquet(f"{corpus_dir}/manifest")


def read_token_shards(
    spark: SparkSession, corpus_dir: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read a corpus as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset, and ``token_ids`` holds little-endian unsigned 32-bit
    integers. If the inclusive range ``doc_ids`` is given, only the shards and blocks of those documents are read.
    """
    corpus_dir = qualify_path(spark, corpus_dir)
    manifest = spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{corpus_dir}/manifest"
    )
    if doc_ids:
        manifest = manifest.where(
            (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{corpus_dir}/shards/{shard['file']}") as source:
                yield from _read_documents(PlaneReader(source), shard["start"], doc_ids)

    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class _LibraryEncoder:
    """Encoder backed by the ``tokenizers`` library. Splits text into pieces only if the token IDs are unaffected."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark gives each task one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        split_config = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        byte_level_config = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        self._splits_plainly = (
            tokenizer.normalizer is None
            and byte_level_config.items() <= split_config.items()
        )
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._pieces = PieceEncoder(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        no_split_mask = np.full(len(texts), not self._splits_plainly)
        for token in self._added_tokens:
            no_split_mask |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return self._pieces.encode(texts, no_split_mask)

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[list[int]]:
        # The library's encodings take hundreds of bytes per token, so use small batches to limit memory.
        for batch_slice in slice_by_size(
            np.fromiter(map(len, pieces), np.int64), 2**16
        ):
            texts = [piece.decode(errors="replace") for piece in pieces[batch_slice]]
            yield from (
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )


def _build_shard_metadata(file_name: str, documents: pa.Table) -> pa.RecordBatch:
    doc_id_range = pc.min_max(documents["doc_id"])
    return pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [len(documents)],
            "n_tokens": [pc.sum(documents["n_tokens"])],
            "first_doc_id": [doc_id_range["min"]],
            "last_doc_id": [doc_id_range["max"]],
        }
    )


def _read_documents(
    shard: PlaneReader, start: int, doc_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    start_row, end_row = 0, len(shard.doc_ids)
    if doc_ids:
        non_null_ids = shard.doc_ids.drop_null().to_numpy()
        start_row = shard.doc_ids.null_count + np.searchsorted(
            non_null_ids, doc_ids[0], "left"
        )
        end_row = shard.doc_ids.null_count + np.searchsorted(
            non_null_ids, doc_ids[1], "right"
        )
    for row_slice in slice_by_size(
        np.diff(shard.offsets)[start_row:end_row], SLICE_BYTES // 4
    ):
        offsets = shard.offsets[
            start_row + row_slice.start : start_row + row_slice.stop + 1
        ]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start_row:end_row][row_slice],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pack_bytes(
                    shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ).cast(pa.binary()),
            }
        )
