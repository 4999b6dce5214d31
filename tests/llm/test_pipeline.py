from __future__ import annotations

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    edge_case_documents,
    generate_text,
    write_tables,
)
from tidebook.llm.queries import read_corpus_table
from tidebook.session import write_scratch


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_docs = {
        doc_id: generate_text(doc_id, 80, vocabulary=300) for doc_id in range(100, 200)
    }
    low_quality_docs = {
        doc_id: generate_text(doc_id, 80, vocabulary=300).replace(" ", " ### ")
        for doc_id in range(200, 240)
    }
    benchmark_text = generate_text(1, 20)
    injected_docs = {
        300: clean_docs[100],
        301: f"{clean_docs[101]} more",
        302: f"{generate_text(2, 50, 300)} {benchmark_text}",
    }
    injected_docs[303] = "Ask jo@example.com"  # Synthetic email address.
    labels = [(doc_id, int(doc_id in clean_docs), 0) for doc_id in range(110, 230)]
    data_dir = write_tables(
        tmp_path,
        documents=(clean_docs | low_quality_docs | injected_docs).items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    documents_df, removed_ids = (
        read_corpus_table(spark, data_dir, "documents").selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_scratch(stage(spark, documents_df, data_dir))
        assert output_df.dtypes == documents_df.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in documents_df.join(output_df, "doc_id", "left_anti").collect()
            }
        )
        documents_df = output_df
    assert removed_ids == [set(low_quality_docs), {300, 301}, {302}, set()]
    expected = clean_docs | {303: "Ask [EMAIL]"}
    assert to_multiset(documents_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (*row, len(row[1])) for row in expected.items()
    )


@pytest.mark.parametrize(
    "documents", [edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, documents):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, documents=documents))
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest(), True)
        for doc_id, text in set(documents)
    ]
    assert to_multiset(
        result_df.selectExpr("doc_id", "decoded_sha256", "n_tokens = size(token_ids)")
    ) == to_multiset(expected)


def test_quality_filter_and_decontamination_handle_edge_cases(spark, tmp_path):
    clean_docs = [(i, generate_text(i, 40)) for i in range(100, 200)]
    low_quality_docs = [
        (i, generate_text(i, 40).replace(" ", " ### ")) for i in range(200, 230)
    ]
    labels = [
        (doc_id, int(doc_id not in dict(low_quality_docs)), 0)
        for doc_id, _ in clean_docs + low_quality_docs + edge_case_documents()
    ]
    benchmark_items = [
        (None, " ".join(generate_text(7, 30_000).split()[-10:])),
        (1, None),
        (2, ""),
        (3, "ANOTHER text"),
        (3, ""),
    ]
    documents = [
        *clean_docs,
        *low_quality_docs,
        (None, low_quality_docs[0][1]),
        *edge_case_documents(),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=[*labels, (100, None, None)],
        benchmark=benchmark_items,
    )

    filtered_df = corpus_pipeline.filter_by_quality(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    accepted = set(to_multiset(filtered_df.select("doc_id", "text")))
    contaminated = {edge_case_documents()[-1], (5, "One id with another text")}
    assert (
        {*clean_docs, *contaminated}
        <= accepted
        <= {*clean_docs, *edge_case_documents()}
    )
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in accepted - contaminated
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    ) == to_multiset(expected)
