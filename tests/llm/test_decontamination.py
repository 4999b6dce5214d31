from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    generate_text,
    setting,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.decontamination import drop_contaminated


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def expected_contamination(documents, benchmark):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        joined_ids = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(matched_positions), len(matched_ids), sha256(
            joined_ids.encode()
        ).hexdigest(), bool(matched_positions)


def test_sample_matches_brute_force(spark, sample, sample_documents):
    benchmark = zip(*pq.read_table(f"{sample}/benchmark.parquet").to_pydict().values())
    expected = to_multiset(expected_contamination(sample_documents, benchmark))
    assert to_multiset(queries.benchmark_contamination(spark, sample)) == expected
    assert any(row[-1] for row in expected)


# A vocabulary of two or three words produces many overlapping and repeated n-grams.
DENSE_DOCUMENTS = [
    (100 + seed, generate_text(seed, seed, vocabulary=2 + seed % 2))
    for seed in range(80)
]
EDGE_CASE_BENCHMARK_ITEMS = [
    *(
        (length, generate_text(length, length, vocabulary=2).upper())
        for length in (2, 3, 4, 5, 9, 10, 11, 40)
    ),
    (20, None),
    (21, "?!"),
    (22, "Ärger"),
    (22, "word, for word"),
    (23, "word for word"),
    (None, "row without"),
    (24, generate_text(7, 3000)),
]


@pytest.mark.parametrize(
    ("documents", "benchmark"),
    [
        (edge_case_documents() + DENSE_DOCUMENTS, EDGE_CASE_BENCHMARK_ITEMS * 2),
        (edge_case_documents(), []),
        ([], EDGE_CASE_BENCHMARK_ITEMS),
    ],
    ids=["odd rows", "no items", "no documents"],
)
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, documents, benchmark):
    folder = write_tables(tmp_path, documents=documents, benchmark=benchmark)
    assert to_multiset(queries.benchmark_contamination(spark, folder)) == to_multiset(
        expected_contamination(documents, benchmark)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_drops_ten_word_overlap_and_keeps_nine_word_overlap(spark, broadcast_limit):
    words = generate_text(1, 30).split()
    clean_rows = [(1, " ".join(words[3:12])), (2, None), (3, " ".join(reversed(words)))]
    documents = create_df(spark, [*clean_rows, (1, f"so: {'-'.join(words[3:13])}!")])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        decontaminated_df = drop_contaminated(
            documents, create_df(spark, [(1, " ".join(words))], "benchmark")
        )
        assert decontaminated_df.dtypes == documents.dtypes
        assert to_multiset(decontaminated_df.select("doc_id", "text")) == to_multiset(
            clean_rows
        )
