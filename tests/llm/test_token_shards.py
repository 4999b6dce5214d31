from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    generate_text,
    setting,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.pieces import get_vocabulary_path
from tidebook.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from tidebook.llm.token_shards import read_token_shards, write_token_shards


def expected_documents(documents, vocabulary_file=queries.TOKENIZER_FILE, end_id=0):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(vocabulary_file)))
    offset = 0
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


def expected_checksums(documents):
    return to_multiset(
        (*row, zlib.crc32(token_bytes))
        for *row, token_bytes in expected_documents(documents)
    )


def test_sample_round_trip_matches_reference_tokenizer(spark, sample, sample_documents):
    assert to_multiset(queries.token_shards(spark, sample)) == expected_checksums(
        sample_documents
    )


@pytest.mark.parametrize(
    "documents", [edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, documents):
    data_dir = write_tables(tmp_path, documents=documents)
    assert to_multiset(queries.token_shards(spark, data_dir)) == expected_checksums(
        documents
    )


def test_reads_document_range_across_bit_plane_shards(spark, tmp_path):
    documents = [
        (None, "first"),
        *((i, generate_text(i, i)) for i in reversed(range(60))),
    ]
    output_dir = str(tmp_path / "with a space")
    vocabulary_file = "word_bpe_49k.json"
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        options = {"end_id": 70_000, "block_ids": 37, "plane_bits": 1, "shard_ids": 300}
        write_token_shards(
            create_df(spark, documents),
            output_dir,
            get_vocabulary_path(vocabulary_file),
            **options,
        )
    expected = list(expected_documents(documents, vocabulary_file, end_id=70_000))
    assert spark.read.parquet(f"{output_dir}/manifest").count() > 5
    assert to_multiset(
        read_token_shards(spark, output_dir, doc_ids=(2, 41))
    ) == to_multiset(expected[3:43])

    # Simulate a partial shard left by a task attempt on a lost executor.
    (
        tmp_path / "with a space" / "shards" / "00000000-00000-unfinished.planes"
    ).write_bytes(b"half a shard")
    assert to_multiset(read_token_shards(spark, output_dir)) == to_multiset(expected)


def serialize_shard(token_ids, layout):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    writer.append(pa.array([1]), token_ids, np.array([len(token_ids)]))
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
def test_reads_arbitrary_token_ranges(id_bytes, plane_bits):
    token_ids = np.random.default_rng(0).integers(0, 256**id_bytes, 1000)
    reader = PlaneReader(
        pa.BufferReader(
            serialize_shard(
                token_ids, PlaneLayout(100 - id_bytes % 2, id_bytes, plane_bits)
            )
        )
    )
    for start, stop in [
        (0, 1000),
        (0, 1),
        (99, 101),
        (100, 200),
        (999, 1000),
        (500, 500),
    ]:
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()


def test_rejects_token_id_overflow_and_truncated_file():
    with pytest.raises(ValueError, match="does not fit"):
        serialize_shard(np.array([2**16]), PlaneLayout(id_bytes=2))
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(serialize_shard(np.arange(9), PlaneLayout())[:-1]))
