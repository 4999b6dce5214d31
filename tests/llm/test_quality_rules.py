from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    get_physical_plan,
    generate_text,
    write_tables,
)
from tidebook.llm import queries
from tidebook.llm.quality_rules import QualityRule, apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def expected_quality_metrics(documents):
    for doc_id, text in documents:
        words = WORD.findall(text or "")
        lines = list(filter(WORD.search, (text or "").split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        yield doc_id, *metrics, len(words) < 50 or 2 * n_repeated > len(words)


def test_sample_matches_brute_force_without_shuffle_explode_or_udfs(
    spark, sample, sample_documents
):
    result_df = queries.quality_rule_verdicts(spark, sample)
    assert not re.search("Exchange|Generate|Python|Arrow", get_physical_plan(result_df))
    assert to_multiset(result_df.drop("kept", "failed_rules")) == to_multiset(
        expected_quality_metrics(sample_documents)
    )


def test_rule_results_agree_with_quality_labels(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    labeled_df = queries.quality_rule_verdicts(spark, sample).join(labels_df, "doc_id")
    outcome_counts = to_multiset(labeled_df.select("base_failed", "quality", "kept"))
    assert (
        outcome_counts[True, 0, True]
        == outcome_counts[True, 1, True]
        == outcome_counts[False, 0, True]
        == 0
    )
    assert outcome_counts[False, 1, False] <= 0.01 * outcome_counts[False, 1, True]


EDGE_CASES = [
    *((100 + seed, generate_text(seed, seed, vocabulary=4)) for seed in range(60)),
    (200, "a b\na b\r\n\n\n \n \na b\n#<>|"),
    (201, f"{generate_text(1, 13)} x {generate_text(2, 25)} {generate_text(1, 13)}"),
]


@pytest.mark.parametrize(
    "documents", [edge_case_documents() + EDGE_CASES, []], ids=["odd rows", "no rows"]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, documents):
    result_df = queries.quality_rule_verdicts(
        spark, write_tables(tmp_path, documents=documents)
    )
    assert to_multiset(result_df.drop("kept", "failed_rules")) == to_multiset(
        expected_quality_metrics(documents)
    )


def test_each_default_rule_flags_its_violation(spark):
    lines = [f"the {generate_text(seed, 9)}" for seed in range(10)]
    texts_by_rule = {
        "": "\n".join(lines),
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines * 2),
        "word_length": "\n".join(line + "x" * 200 for line in lines),
        "symbols": " ## ".join(lines),
        "stop_words": " ".join(f"word{i}" for i in range(99)),
        "repeated_lines": "\n".join(f"{line}\nsame\n other" for line in lines),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    results = (
        apply_quality_rules(create_df(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in results] == [
        (name, not name) for name in texts_by_rule
    ]


def test_supports_custom_rules_and_stop_words(spark):
    documents_df = create_df(spark, [(1, "Och så"), (2, "och så vidare"), (3, None)])
    rules = [QualityRule("swedish", "n_stop_words", per="n_words", least=0.5)]
    result_df = apply_quality_rules(documents_df, rules, stop_words=["och"])
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        [(1, True), (2, False), (3, True)]
    )
    assert apply_quality_rules(documents_df, rules=[]).where("kept").count() == 3
