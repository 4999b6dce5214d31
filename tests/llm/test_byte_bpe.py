from __future__ import annotations

import gc
import sys
import unicodedata
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    get_physical_plan,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.byte_bpe import TreeCodec, WordEncoder, decode, encode, read_ranks
from tidebook.llm.pieces import SPLIT_PATTERN, get_vocabulary_path

hypothesis_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec_and_library(vocabulary=queries.BPE_RANKS_FILE):
    ranks = read_ranks(get_vocabulary_path(vocabulary))
    return TreeCodec(ranks), build_tiktoken_encoding(ranks)


def expected_digests(documents):
    for doc_id, text in documents:
        ids = codec_and_library()[1].encode_ordinary(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        yield doc_id, len(ids), *digests


def test_sample_encoding_matches_tiktoken_without_shuffle(
    spark, sample, sample_documents
):
    result = queries.bpe_round_trip(spark, sample)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert to_multiset(result) == to_multiset(expected_digests(sample_documents))


@pytest.mark.parametrize(
    "documents", [edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, documents):
    folder = write_tables(tmp_path, documents=documents)
    assert to_multiset(queries.bpe_round_trip(spark, folder)) == to_multiset(
        expected_digests(documents)
    )


def test_separate_encode_and_decode_calls_round_trip(spark):
    ranks_path = get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    rows = decode(
        encode(create_df(spark, edge_case_documents()), ranks_path), ranks_path
    ).collect()
    assert [row.decoded for row in rows] == [(row.text or "").encode() for row in rows]
    assert (
        decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), ranks_path)
        .first()
        .decoded
        == b""
    )


def test_codecs_are_released_after_each_task(spark, sample):
    def count_codecs(batches):
        for _ in batches:
            n_codecs = sum(
                type(obj).__name__ in ("TreeCodec", "WordEncoder")
                for obj in gc.get_objects()
            )
            yield pa.record_batch({"alive": [n_codecs]})

    documents = queries.read_corpus_table(spark, sample, "documents").repartition(8)
    encode(documents, get_vocabulary_path(queries.BPE_RANKS_FILE)).write.format(
        "noop"
    ).mode("append").save()
    assert to_multiset(
        spark.range(64, numPartitions=64).mapInArrow(count_codecs, "alive long")
    ) == {(0,): 64}


@hypothesis_settings
@given(st.lists(st.none() | st.lists(st.integers(0, 50_000), max_size=70), max_size=5))
def test_tree_decoding_preserves_token_order(token_sequences):
    codec, reference = codec_and_library()
    expected = [reference.decode_bytes(ids or []) for ids in token_sequences]
    assert (
        codec.decode(pa.array(token_sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_unknown_token_id_raises():
    with pytest.raises(IndexError):
        codec_and_library()[0].decode(pa.array([[60_000]]))


@pytest.mark.parametrize(
    "vocabulary", [queries.BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
@hypothesis_settings
@given(
    st.lists(
        st.text("ast'rel 1.\n\t\x1cé\u00a0\u0085\u2003\u3000漢😀", max_size=40),
        max_size=4,
    )
)
def test_pretokenization_preserves_token_ids(vocabulary, texts):
    codec, reference = codec_and_library(vocabulary)
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_new_unicode_letters_and_numbers_split_like_tiktoken():
    unassigned = "".join(
        character
        for character in map(chr, range(sys.maxunicode))
        if unicodedata.category(character) == "Cn"
    )
    # After a letter or number, 's is a token. After a symbol, the apostrophe is grouped with that symbol.
    texts = [
        f"{character}'s" for character in regex.findall(r"[\p{L}\p{N}]", unassigned)
    ]
    codec, reference = codec_and_library()
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_invalid_utf8_round_trips():
    # These texts are corrupted on purpose.
    codec = codec_and_library()[0]
    invalid_utf8 = [b"caf\xe9 \xff\xfe's", b"\xf0\x9f\x98", b"\xed\xa0\x80\xc3\xa9"]
    assert (
        codec.decode(codec.encode(pa.array(invalid_utf8))).to_pylist() == invalid_utf8
    )


@hypothesis_settings
@given(
    merged_tokens=st.lists(
        st.text("ab", min_size=2, max_size=6), unique=True, max_size=30
    ),
    word=st.text("ab", min_size=7, max_size=90),
)
def test_join_matches_tiktoken_for_any_ranks_and_split_point(merged_tokens, word):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = WordEncoder(ranks, leaf_bytes=1)
    data = word.encode()
    expected = tuple(build_tiktoken_encoding(ranks).encode_ordinary(word))
    for split_point in range(1, len(data)):
        assert (
            codec.join(
                codec.reduce(data[:split_point]), codec.reduce(data[split_point:])
            )
            == expected
        )
