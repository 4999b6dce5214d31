"""All addresses, phone numbers and card numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    setting,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.personal_data import find_personal_data, redact_personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_pii_results(documents):
    for doc_id, text in documents:
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        ]
        spans = sorted(
            (span for spans in spans_by_kind for span in spans),
            key=lambda span: span[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        yield doc_id, *map(len, spans_by_kind), sha256(
            serialized.encode()
        ).hexdigest(), serialized, len(spans)


def generate_fuzz_documents():
    parts = [
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
        "007",
        "a@b.c",
        "+1 (988) 555-2485",
        *"@._-+ 1x😀\n",
    ]
    rng = random.Random(0)
    return [(100 + i, "".join(rng.choices(parts, k=i % 40))) for i in range(600)]


def test_sample_matches_brute_force_without_spurious_context_matches(
    spark, sample, sample_documents
):
    assert to_multiset(queries.personal_data_spans(spark, sample)) == to_multiset(
        expected_pii_results(sample_documents)
    )


LONG_REPETITIVE_DOCUMENTS = [
    (10, "1 " * 50_000 + "1x"),
    (11, "a@b" + ".c" * 50_000),
    (12, "é 1.2.3.4 x@y.z " * 5_000),
]


@pytest.mark.parametrize(
    "documents",
    [edge_case_documents() + generate_fuzz_documents() + LONG_REPETITIVE_DOCUMENTS, []],
    ids=["odd rows", "no rows"],
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, documents):
    rows = queries.personal_data_spans(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    regex_spans = {row[:-2]: row[-2] for row in expected_pii_results(documents)}
    assert to_multiset(row[:-2] for row in rows) == to_multiset(
        row[:-2] for row in expected_pii_results(documents)
    )
    assert all(
        set(regex_spans[row[:-2]].split(",")) - {""} <= set(row.spans.split(","))
        for row in rows
    )


def discover_pii_spans(spark, texts, **options):
    rows = find_personal_data(create_df(spark, enumerate(texts)), **options).collect()
    inferred_spans = (
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if not span.is_certain
    )
    return {(span.kind, text[span.start : span.end]) for text, span in inferred_spans}


def test_bootstrapping_learns_new_patterns_from_discovered_instances(spark):
    local_numbers = [f"555-010{number}" for number in range(8)]
    texts = [
        *(f"Please call +1 202 555 01{number:02}." for number in range(60)),
        *(f"😀 CALL {number}. Hotline: {number}." for number in local_numbers),
        "Hotline: (030) 555 0199.",
        *(f"Write to user{number}@example.com." for number in range(8)),
        "Write to jo [at] example [dot] org.",
        "Call v2_final.txt. Order 555-7777. In the 1914-1918 war.",
    ]
    first_pass_matches = {("phone", number) for number in local_numbers} | {
        ("email", "jo [at] example [dot] org")
    }
    assert discover_pii_spans(spark, texts, iterations=1) == first_pass_matches
    assert discover_pii_spans(spark, texts) == first_pass_matches | {
        ("phone", "(030) 555 0199")
    }


def generate_texts_with_prefix(prefix, n_seeds, local_numbers):
    seeds = [f"+1 202 555 01{number:02}" for number in range(n_seeds)]
    return [f"{prefix} {number}." for number in (*seeds, *local_numbers)]


def test_bootstrapping_propagates_through_long_pattern_chain(spark):
    prefixes = ["Call", "Hotline", "Ring", "Dial", "Fax", "Mobile", "Pager"]
    numbers = [f"555-020{i}" for i in range(len(prefixes))]
    texts = [
        text
        for i, prefix in enumerate(prefixes)
        for text in generate_texts_with_prefix(prefix, 4, numbers[: i + 1][-2:])
    ]
    assert discover_pii_spans(spark, texts) == {("phone", number) for number in numbers}


def test_bootstrapping_continues_when_only_confidence_increases(spark):
    numbers = ["555-0200", "555-0201", "555-0202"]
    texts = generate_texts_with_prefix(
        "Call", 14, numbers[:1]
    ) + generate_texts_with_prefix("Hotline", 4, numbers)
    assert discover_pii_spans(spark, texts) == {("phone", number) for number in numbers}


def test_confidence_scores_match_reference_graph_propagation(spark):
    rng = random.Random(4)
    prefixes = ["Call", "Hotline", "Ring", "Dial", "Fax", "Order"]
    seeds, candidates = (
        [f"{stem}{number:02}" for number in range(30)]
        for stem in ("+1 202 555 01", "555-02")
    )
    edge_specs = [(14, 0, 3), (9, 2, 6), (5, 3, 8), (3, 6, 9), (6, 8, 20), (0, 18, 30)]
    graph = {
        prefix: rng.sample(seeds, n) + candidates[start:stop]
        for prefix, (n, start, stop) in zip(prefixes, edge_specs)
    }
    scores, previous_scores = dict.fromkeys(seeds, 1.0), None
    while scores != previous_scores:
        previous_scores = dict(scores)
        for values in graph.values():
            known_scores = [
                previous_scores[value] for value in values if value in previous_scores
            ]
            if (
                len(known_scores) >= 4
                and (pattern_score := sum(known_scores) / (len(values) + 1)) >= 0.6
            ):
                scores |= {
                    value: max(scores.get(value, 0), round(0.9 * pattern_score, 6))
                    for value in values
                }

    texts = [
        f"{prefix} {value}." for prefix, values in graph.items() for value in values
    ]
    rows = find_personal_data(create_df(spark, enumerate(texts))).collect()
    actual_scores = {
        texts[row.doc_id][span.start : span.end]: span.confidence
        for row in rows
        for span in row.spans
    }
    assert 5 < len(actual_scores.keys() - seeds) < len(candidates)
    assert dict.fromkeys(seeds, 1.0) | actual_scores == pytest.approx(scores, abs=1e-5)


def test_bootstrapping_uses_custom_seeds_and_ignores_duplicates_and_stop_words(spark):
    texts = [f"Patient no. PX-1000{number}" for number in range(7)]
    texts += ["Ring +1 202 555 0100."] * 50 + ["Ring 555-0123."]
    texts += [f"It is at 10.0.0.{number}." for number in range(50)] + [
        "It is at 1.000.000."
    ]
    seeds_df = spark.createDataFrame(
        [("patient", f"px1000{number}") for number in range(6)],
        "kind string, value string",
    )
    assert discover_pii_spans(spark, texts, seeds=seeds_df) == {
        ("patient", f"PX-1000{number}") for number in range(7)
    }


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, broadcast_limit
):
    cases = {
        "\ufeff😀 jo@example.com\ufeff é 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff é [IP]",
        "x.10.0.0.1.y.10.0.0.2@example.com, 4111-1111-1111-1111.": "[EMAIL], [CARD].",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "1.2.3.4 " * 300: "[IP] " * 300,
        "version 1.2.3": "version 1.2.3",
        "": "",
        None: None,
    }
    documents_df = create_df(spark, [(None, text) for text in cases] * 2)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        redacted_df = redact_personal_data(documents_df)
        assert redacted_df.dtypes == documents_df.dtypes
        assert to_multiset(redacted_df.select("text")) == to_multiset(
            [(text,) for text in cases.values()] * 2
        )
