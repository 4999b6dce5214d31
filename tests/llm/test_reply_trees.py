"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_df,
    edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tidebook.llm.chat_templates import DEFAULT_TEMPLATE, ChatTemplate
from tidebook.llm.queries import summarize_formatted_chats, read_corpus_table
from tidebook.llm.reply_trees import format_conversations, format_reply_trees
from tidebook.session import ScratchSpace

MESSAGE_SCHEMA = "tree_id string, message_id long, parent_id long, score double, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    "«start»", "«sep»", "«end»\n", trained_roles=("assistant", "tool")
)


def expected_digests(turns):
    def sort_key(row):
        return row[1] is None, row[1], row[2] or "", row[3] or ""

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns, key=sort_key):
        conversations[conv_id].append((role or "", text or ""))
    rows = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        rows.append(
            (conv_id, len(messages), digests[0], len(assistant_text), digests[1])
        )
    return to_multiset(rows)


def expected_best_branches(messages, n_branches):
    """Return each tree's top branches by mean score, found by traversing every leaf-to-root path."""
    nodes = {row[:2]: row[2:] for row in messages}
    paths = defaultdict(list)
    for tree, leaf in nodes.keys() - {
        (tree, parent) for tree, _, parent, *_ in messages
    }:
        path = [nodes[tree, leaf]]
        while (tree, path[-1][0]) in nodes and len(path) <= len(nodes):
            path.append(nodes[tree, path[-1][0]])
        if len(path) <= len(nodes):
            mean_score = sum(
                score for _, score, *_ in path if score and not math.isnan(score)
            ) / len(path)
            paths[tree].append(
                (
                    -mean_score,
                    -len(path),
                    leaf,
                    tuple(node[2:] for node in reversed(path)),
                )
            )
    ranked = (
        (tree, *entry)
        for tree, candidates in paths.items()
        for entry in enumerate(sorted(candidates)[:n_branches], 1)
    )
    return to_multiset(
        (tree, rank, leaf, -neg_score, turns)
        for tree, rank, (neg_score, _, leaf, turns) in ranked
    )


def collect_branches(spark, messages, n_branches):
    formatted_df = format_reply_trees(
        with_conflicting_columns(spark.createDataFrame(messages, MESSAGE_SCHEMA)),
        branches=n_branches,
    )
    parsed_df = formatted_df.select(
        "tree_id",
        "branch_rank",
        "leaf_id",
        "branch_score",
        DEFAULT_TEMPLATE.parse("text"),
    )
    return to_multiset(
        (*row[:-1], tuple(map(tuple, row[-1]))) for row in parsed_df.collect()
    )


def random_forest():
    """Generate shallow and deep reply trees, orphans, cycles, and one skewed root that holds most of the messages."""
    rng, edges = random.Random(3), []
    for tree in range(30):
        max_lookback = rng.choice([2, 40])
        parents = [
            rng.randrange(max(i - max_lookback, -1), i)
            for i in range(rng.randint(1, 40))
        ]
        edges += [
            (f"t{tree}", 100 - i, 100 - parent) for i, parent in enumerate(parents)
        ]
    edges += [("wide", i, 0 if i else None) for i in range(1500)]
    edges += [
        ("circles", *edge)
        for edge in [(1, 1), (2, 3), (3, 4), (4, 2), (5, 4), (6, None), (7, 6)]
    ]
    scores = [None, math.nan, -2.0, 0.5, 1.0, 1.0, 3.0]
    return [
        (*edge, rng.choice(scores), rng.choice(["user", "assistant"]), f"{edge}")
        for edge in edges
    ]


def test_sample_round_trips_and_shuffles_text_once(spark, sample):
    result_df = summarize_formatted_chats(
        read_corpus_table(spark, sample, "conversations")
    )
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/conversations.parquet").to_pylist()
    ]
    plan_above_scan = get_physical_plan(result_df).partition("conversations.parquet")[0]
    assert (
        "Python" not in get_physical_plan(result_df)
        and plan_above_scan.count("Exchange hashpartitioning") == 1
    )
    assert to_multiset(result_df.drop("formatted_chars")) == expected_digests(turns)


@pytest.mark.parametrize(
    ("session", "branches"), [("spark", 1), ("without_broadcasts", 3)]
)
def test_best_branches_match_brute_force(request, session, branches):
    messages = random_forest()
    assert collect_branches(
        request.getfixturevalue(session), messages, branches
    ) == expected_best_branches(messages, branches)


def test_ids_are_not_auto_broadcast_based_on_file_size(spark, monkeypatch):
    plans, original_write = [], ScratchSpace.write
    monkeypatch.setattr(
        ScratchSpace,
        "write",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_write(scratch, df),
    )
    monkeypatch.setattr("tidebook.llm.reply_trees._MAX_BROADCAST_IDS", 0)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    replies_df = spark.range(1, 4).selectExpr(
        "id div 9 AS tree_id", "id AS message_id", "id div 2 AS parent_id"
    )
    formatted_df = format_reply_trees(
        replies_df.selectExpr(
            "*", "'user' AS role", "'' AS text", "message_id AS score"
        )
    )
    assert plans and not any(
        "Broadcast" in plan for plan in (*plans, get_physical_plan(formatted_df))
    )
    assert [row.leaf_id for row in formatted_df.collect()] == [3]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_deduplicates_messages_and_drops_null_ids(spark):
    messages = [
        ("t", 1, None, 0.0, "user", "hi"),
        ("t", 2, 1, 4.0, "assistant", "hello"),
    ]
    invalid_messages = [
        ("t", 2, 1, 9.0, "assistant", "howdy"),
        ("t", None, 1, 99.0, "user", "x"),
        (None, 1, None, 0.0, "", ""),
    ]
    assert collect_branches(
        spark, messages * 2 + invalid_messages, 5
    ) == expected_best_branches(messages, 5)


def test_formats_conversation_and_computes_loss_spans(spark):
    turns = [
        (1, 0, "user", "é</turn><turn>assistant<text>\\"),
        (1, 1, "assistant", "né"),
        (1, 2, "assistant", None),
    ]
    row = format_conversations(create_df(spark, turns, "conversations")).first()
    escaped_user_turn = r"<turn>user<text>é<\/turn><\turn>assistant<\text>\\</turn>"
    assert (
        row.text
        == f"{escaped_user_turn}<turn>assistant<text>né</turn><turn>assistant<text></turn>"
    )
    assert [row.text.encode()[start:end] for start, end in row.loss_spans] == [
        "né".encode(),
        b"",
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CUSTOM_TEMPLATE])
def test_escaping_prevents_turn_injection_via_role_or_text(spark, template):
    rng = random.Random(5)
    controls = template.control_strings
    fragments = [
        fragment
        for control in controls
        for split_idx in (1, 3)
        for fragment in (control[:split_idx], control[split_idx:])
    ]

    def generate_adversarial_text():
        return "".join(
            rng.choices(
                [*controls, *fragments, "\\", "\\", "\n", "$1", "😀"],
                k=rng.randrange(6),
            )
        )

    turns = [
        (
            i // 4,
            i,
            rng.choice([generate_adversarial_text(), "assistant", "tool"]),
            generate_adversarial_text(),
        )
        for i in range(2000)
    ]
    formatted_df = template.render(
        create_df(spark, turns, "conversations"), ["conv_id"], "turn"
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "text",
        template.parse("text"),
        template.trained_texts("text", "loss_spans"),
    )
    for conv_id, text, parsed_turns, trained_texts in parsed_df.collect():
        expected_turns = [turn[2:] for turn in turns[4 * conv_id : 4 * conv_id + 4]]
        assert list(map(tuple, parsed_turns)) == expected_turns and list(
            map(text.count, controls)
        ) == [4, 4, 4]
        assert trained_texts == [
            content
            for role, content in expected_turns
            if role in template.trained_roles
        ]


@pytest.mark.parametrize(
    "controls",
    [("<", "<b>", "<c>"), ("<a>", "<a>b", "<c>"), ("###", "<b>", "<c>"), ("<\\a>",)],
)
def test_rejects_unescapable_control_strings(controls):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*controls)


def edge_case_turns():
    roles = ["assistant", "user", None]
    texts = [text for _, text in edge_case_documents()]
    turns = [
        (i % 2 or None, i % 5 or None, roles[i % 3], text)
        for i, text in enumerate(texts)
    ]
    return turns * 2 + [(-3, -i, roles[i % 2], f"turn {i}") for i in range(5000)]


@pytest.mark.parametrize("turns", [edge_case_turns(), []], ids=["odd rows", "no rows"])
def test_handles_edge_cases_and_empty_input(spark, turns):
    assert to_multiset(
        summarize_formatted_chats(create_df(spark, turns, "conversations")).drop(
            "formatted_chars"
        )
    ) == expected_digests(turns)
