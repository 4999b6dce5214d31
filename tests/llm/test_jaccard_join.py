from __future__ import annotations

import random
import re
from itertools import combinations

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
from tidebook.llm.jaccard_join import (
    build_candidate_tiles,
    choose_size_boundary,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tidebook.llm.shingle_sets import fingerprint_shingle_set, find_candidate_sets
from tidebook.session import ScratchSpace

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def expected_components(documents, width=5, percent=75):
    sets = []
    for _, text in documents:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{row} for row in range(len(sets))]
    degrees = [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    ids = [
        [documents[row][0] for row in component if documents[row][0] is not None]
        for component in components
    ]
    return to_multiset(
        (row[0], len(sets[i]), min(ids[i], default=None), degrees[i])
        for i, row in enumerate(documents)
    )


def generate_near_duplicates(seed):
    """Generate edited copies of texts of 1 to 120 words, many of them close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster, (length, n_copies) in enumerate(
        [(120, 90), *((rng.randint(1, 40), 6) for _ in range(60))]
    ):
        for _ in range(n_copies):
            words = generate_text(cluster, length, vocabulary=12).split()
            for _ in range(rng.randrange(4)):
                position = rng.choice([0, len(words), rng.randrange(len(words))])
                words.insert(position, rng.choice("xyz"))
            texts.append(
                " ".join(words) + rng.choice(["", " a line that half of them end in"])
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_matches_brute_force(spark, sample, sample_documents):
    assert to_multiset(queries.near_copy_classes(spark, sample)) == expected_components(
        sample_documents
    )


@pytest.mark.parametrize(
    "documents", [edge_case_documents() * 2, []], ids=["odd rows", "no rows"]
)
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, documents):
    assert to_multiset(
        queries.near_copy_classes(spark, write_tables(tmp_path, documents=documents))
    ) == expected_components(documents)


@pytest.mark.parametrize(
    ("boundary", "width", "percent"), [(1, 5, 75), (20, 5, 75), (1000, 2, 50)]
)
def test_result_is_independent_of_boundary_block_size_and_batch_size(
    spark, boundary, width, percent
):
    documents = generate_near_duplicates(boundary)
    options = {
        "shingle_words": width,
        "min_percent": percent,
        "boundary": boundary,
        "block_sets": 16,
    }
    with setting(
        spark,
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        "5" if boundary == 20 else "1000",
    ):
        clusters_df = cluster_near_duplicates(
            create_df(spark, documents).repartition(3), **options
        )
    assert to_multiset(clusters_df.select(*COLUMNS)) == expected_components(
        documents, width, percent
    )


def test_deduplicates_transitively_with_inclusive_threshold(spark):
    words = generate_text(1, 60).split()
    # Adjacent documents share 6 of 8 distinct shingles, exactly the 75% Jaccard threshold.
    chain = [(100 - start, " ".join(words[start : start + 11])) for start in range(40)]
    edge_cases = [
        (1, None),
        (2, None),
        (3, "twice"),
        (3, "twice"),
        (None, "TWICE"),
        (None, "alone"),
        (3, "another"),
    ]
    documents = create_df(spark, chain + edge_cases)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [
        chain[-1],
        (1, None),
        (2, None),
        (3, "twice"),
        (None, "alone"),
        (3, "another"),
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def get_linkable_sets(documents):
    sets_df = (
        documents.select(fingerprint_shingle_set("text", 5).alias("set"))
        .selectExpr("set.*", "1L AS copies")
        .distinct()
    )
    return find_candidate_sets(documents.select("text"), sets_df, 5, 75, ScratchSpace())


def test_shingle_frequent_in_only_one_partition_is_listed_and_counted_once(spark):
    versions = [(i, f"{generate_text(1, 24)} {i}") for i in range(500)]
    candidates_df = get_linkable_sets(
        create_df(spark, versions).coalesce(1).union(create_df(spark, versions[:5]))
    )
    assert to_multiset(
        candidates_df.selectExpr("size", "size(shingles)", "prefix", "list_entries")
    ) == {(21, 20, 5, 5 * 500): 500}


@pytest.mark.parametrize("n_families", [100, 200])
def test_shared_footer_creates_no_cross_cluster_candidates(spark, n_families):
    bodies = [generate_text(cluster, 150) for cluster in range(n_families)]
    footer = generate_text(-1000, 30)
    documents = [
        (i, f"v{i} {bodies[i % n_families]} {footer}") for i in range(40 * n_families)
    ]
    candidates_df = get_linkable_sets(create_df(spark, documents).repartition(5))
    tiles_df = build_candidate_tiles(
        candidates_df, choose_size_boundary(candidates_df, 75), 512, 75, ScratchSpace()
    )
    assert to_multiset(
        tiles_df.groupBy("leader", "low", "high").count().select("count")
    ) == {(40,): n_families}


def test_longer_posting_lists_increase_size_boundary(spark):
    def compute_boundary(list_length):
        sets = [
            (size, size // 4 + 1, (size // 4 + 1) * list_length)
            for size in range(1, 400)
        ]
        return choose_size_boundary(
            spark.createDataFrame(sets, "size long, prefix int, list_entries long"), 75
        )

    assert compute_boundary(2) < compute_boundary(32) < 400 <= compute_boundary(500)
