from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    to_multiset,
    edge_case_documents,
    setting,
    with_conflicting_columns,
)
from tidebook.llm.merkle_manifest import (
    find_missing_documents,
    verify_documents,
    write_manifest,
)
from tidebook.llm.midstates import ParentNode
from tidebook.llm.queries import run_manifest_check, read_corpus_table

VERIFICATION_COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "sha2(proof, 256)",
    "folded_root",
    "verified",
)


class Document(NamedTuple):
    doc_id: int | None
    source: str | None
    lang: str | None
    n_chars: int | None
    text: str | None


def table(spark, documents):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return with_conflicting_columns(
        spark.createDataFrame(list(map(tuple, documents)), schema)
    )


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def grow(nodes, fan_out):
    """Build a Merkle tree and return its root and each leaf's proof path (left and right siblings per level)."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for path, (group_idx, slot) in zip(
            paths, (divmod(position, fan_out) for position in positions)
        ):
            path.append((groups[group_idx][:slot], groups[group_idx][slot + 1 :]))
        nodes, positions = list(map(digest, groups)), [
            position // fan_out for position in positions
        ]
    return nodes[0] if nodes else None, paths


def expected_verification_results(original_rows, rows_to_verify, fan_out=16):
    def sort_key(row):
        return (
            row.source is not None,
            (row.source or "").encode(),
            row.doc_id is not None,
            row.doc_id,
            leaf(row),
        )

    source_groups = [
        list(rows)
        for _, rows in groupby(
            sorted(original_rows, key=sort_key), lambda row: row.source
        )
    ]
    subtrees = [grow(list(map(leaf, rows)), fan_out) for rows in source_groups]
    root, subroot_paths = grow([subroot for subroot, _ in subtrees], fan_out)
    proof_lookup = {}
    for rows, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, path in zip(rows, paths):
            for key in (row, row.doc_id):
                proof_lookup.setdefault(key, (leaf(row), subroot, path + subroot_path))

    def verify_row(row):
        if row.doc_id not in proof_lookup:
            return row.doc_id, *[None] * 5, False
        stored_leaf, subroot, path = proof_lookup.get(row, proof_lookup[row.doc_id])
        node_hash = leaf(row)
        for left, right in path:
            node_hash = digest([*left, node_hash, *right])
        proof_digest = digest(node for left, right in path for node in left + right)
        return (
            row.doc_id,
            stored_leaf,
            subroot,
            root,
            proof_digest,
            node_hash,
            node_hash == root,
        )

    return to_multiset(map(verify_row, rows_to_verify))


def test_sample_matches_reference_merkle_tree(spark, sample):
    rows = [
        Document(**row)
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    documents_df = read_corpus_table(spark, sample, "documents")
    assert to_multiset(
        run_manifest_check(documents_df, documents_df)
    ) == expected_verification_results(rows, rows)


@pytest.mark.parametrize(
    ("session", "fan_out", "levels"), [("spark", 16, 1), ("without_broadcasts", 3, 2)]
)
def test_tree_is_independent_of_tiling_and_partitioning(
    request, tmp_path, session, fan_out, levels
):
    spark = request.getfixturevalue(session)
    rng = random.Random(fan_out)
    names = [None, "", "Z", "a", "é", "￿", "😀", *(f"source {i}" for i in range(12))]
    sizes = [1, 2, 3, 4, 9, 10, 15, 16, 17, 27, 28, 81, 82, 256, 257, 600, 1, 1, 1]
    sources = [name for name, size in zip(names, sizes) for _ in range(size)]
    original_rows = [
        Document(rng.getrandbits(64) - 2**63, source, "en", 1, "x")
        for source in sources
    ]
    rng.shuffle(original_rows)
    # Every seventh row is corrupted on purpose.
    edits = [
        {"text": "X"},
        {"text": None},
        {"source": "moved"},
        {"lang": "e", "n_chars": None},
    ]
    rows_to_verify = [
        row if i % 7 else row._replace(**edits[i % 4])
        for i, row in enumerate(original_rows)
    ]

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_manifest(
            table(spark, original_rows),
            f"{tmp_path}/manifest",
            fan_out=fan_out,
            tile_levels=levels,
        )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    result_df = verify_documents(table(spark, rows_to_verify), manifest_df)
    assert to_multiset(
        result_df.selectExpr(*VERIFICATION_COLUMNS)
    ) == expected_verification_results(original_rows, rows_to_verify, fan_out)
    assert manifest_df.selectExpr("max(size(keys))").first()[0] == fan_out**levels


def test_proof_reconstructs_root_and_missing_and_unknown_rows_are_reported(
    spark, tmp_path
):
    original_rows = [
        Document(i, f"s{i % 2}", None, None, f"text {i}") for i in range(512)
    ]
    manifest_df = write_manifest(table(spark, original_rows), f"{tmp_path}/manifest")
    modified_df = table(
        spark, [*original_rows[1:], Document(-1, "s0", None, None, "foreign")]
    )
    results = {
        row.doc_id: row for row in verify_documents(modified_df, manifest_df).collect()
    }
    assert [doc_id for doc_id, row in results.items() if not row.verified] == [-1]
    assert to_multiset(find_missing_documents(modified_df, manifest_df)) == to_multiset(
        [(0, "s0", leaf(original_rows[0]))]
    )

    node = leaf(original_rows[77])
    proof = results[77].proof
    for slot, n_siblings in zip(results[77].slots, [15, 15, 1], strict=True):
        node = digest([proof[: 64 * slot], node, proof[64 * slot : 64 * n_siblings]])
        proof = proof[64 * n_siblings :]
    assert (node, proof) == (results[77].root, "")


def test_text_with_wrong_id_fails_verification_when_leaf_hash_excludes_id(
    spark, tmp_path
):
    def create_documents_df(texts):
        return table(
            spark,
            [
                Document(doc_id, "web", None, None, text)
                for doc_id, text in enumerate(texts)
            ],
        )

    manifest_df = write_manifest(
        create_documents_df("abc"), f"{tmp_path}/manifest", columns=["text"]
    )
    result_df = verify_documents(
        create_documents_df("baca"), manifest_df, columns=["text"]
    )
    assert to_multiset(result_df.select("doc_id", "verified")) == to_multiset(
        enumerate([False, False, True, False])
    )


def edge_case_rows():
    rows = [
        Document(doc_id, None, None, doc_id, text)
        for doc_id, text in edge_case_documents()
    ]
    return rows + [Document(8, "copies", "en", 0, "")] * 9000


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), edge_case_rows()[:1], []],
    ids=["odd rows", "one row", "no rows"],
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    rows_to_verify = [
        *rows,
        *(row._replace(lang="changed") for row in rows[:6]),
        Document(99, None, None, None, None),
    ]
    assert to_multiset(
        run_manifest_check(table(spark, rows), table(spark, rows_to_verify))
    ) == expected_verification_results(rows, rows_to_verify)


def test_parent_node_resumes_from_midstate_without_left_siblings():
    children = [digest(str(i)) for i in range(16)]
    for slot in range(16):
        parent = ParentNode("".join(children).encode())
        parent.children = bytes(64 * slot) + parent.children[64 * slot :]
        for replacement in (children[slot], digest("other")):
            expected = digest([*children[:slot], replacement, *children[slot + 1 :]])
            assert parent.digest_with(slot, replacement.encode()).decode() == expected
