"""Extract the top-scoring conversations from threaded discussions, using only built-in Spark functions.

Messages and their replies form trees. Each root-to-leaf path is one conversation, called a *branch*.

1. Self-join the replies table until every message has the length and score of its path. Each iteration
   doubles the number of ancestors covered (pointer jumping), so a depth of d takes log2(d) iterations.
2. Rank the leaves of each tree. At this point a leaf represents its whole branch.
3. Join the same ancestor tables in reverse order to expand the selected leaves into their branches' messages.

These steps use only IDs and scores. Texts are joined afterwards, and only for the selected branches, so neither
a tree with a third of all messages nor a message with millions of replies ends up in a single skewed task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
)

from tidebook.llm.chat_templates import DEFAULT_TEMPLATE, ChatTemplate
from tidebook.llm.columns import coalesce_empty
from tidebook.operators.joins import lookup_join, union_all
from tidebook.session import ScratchSpace, with_shuffle_cleanup, write_scratch

_MESSAGE_KEY = ["tree_id", "message_id"]
_CONTENT_COLUMNS = ["role", "text"]
_BRANCH_COLUMNS = ["branch_rank", "leaf_id", "branch_score"]
# IDs compress so well that file size is a poor estimate of the memory a broadcast would need.
_MAX_BROADCAST_IDS = 2**17


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, branches: int = 1
) -> DataFrame:
    """Format the top ``branches`` branches of each tree, one conversation per branch.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has
    ``tree_id``, ``branch_rank`` (1-based), ``leaf_id``, ``branch_score`` and the columns of ``ChatTemplate.render``.

    A branch's score is the mean of its message scores, treating null and NaN as 0. Ties are broken by longest
    branch, then by lowest leaf ID. A message whose parent is null or missing is a root.
    Rows with the same IDs are deduplicated, keeping the minimum (parent, score) and the minimum (role, text).
    Messages with a null ID or a cycle in their ancestry are unreachable from any root and are dropped.
    """
    if branches < 1:
        raise ValueError("at least one branch must be chosen")
    messages = messages.select(*_MESSAGE_KEY, "parent_id", "score", "role", "text")
    valid = messages.where(isnotnull("tree_id") & isnotnull("message_id"))
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    replies = _deduplicate_messages(valid.select(*_MESSAGE_KEY, "parent_id", score))
    return _format_top_branches(
        replies,
        _deduplicate_messages(valid.select(*_MESSAGE_KEY, "role", "text")),
        template,
        branches,
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, treating each conversation as a single-branch tree.

    The result has ``conv_id`` and the columns of ``ChatTemplate.render``. Every row is a turn, including duplicates.
    Rows are ordered by turn (nulls last), then role, then text. Rows with a null ID form one conversation.
    Each conversation becomes one row, so it must fit in a single task.
    """
    rows = turns.select(
        struct("conv_id").alias("tree_id"),
        "turn",
        *(coalesce_empty(name).alias(name) for name in _CONTENT_COLUMNS),
    )
    turn_window = Window.partitionBy("tree_id").orderBy(
        asc_nulls_last("turn"), *_CONTENT_COLUMNS
    )
    contents = rows.select(
        "tree_id", row_number().over(turn_window).alias("message_id"), *_CONTENT_COLUMNS
    )
    # Message IDs are row numbers, so parent links can be derived from the row count without reading any text.
    message_ids = (
        rows.groupBy("tree_id")
        .count()
        .selectExpr("tree_id", "explode(sequence(1, int(count))) AS message_id")
    )
    replies = message_ids.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )
    return _format_top_branches(replies, contents, template, branches=1).select(
        "tree_id.conv_id", "text", "loss_spans"
    )


def _format_top_branches(
    replies: DataFrame, contents: DataFrame, template: ChatTemplate, branches: int
) -> DataFrame:
    """Select and render the top branches of each tree.

    Both inputs have one row per message: ``replies`` with its parent and score, ``contents`` with its role and text.
    """
    with ScratchSpace() as scratch:
        replies = scratch.write(with_shuffle_cleanup(replies))
        # The ancestor tables use their own session. They grow with the message count, so disable broadcast joins.
        replies.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        ancestor_tables = _build_ancestor_tables(replies, scratch)
        positions = write_scratch(
            _expand_branches(
                _select_top_leaves(replies, ancestor_tables, branches), ancestor_tables
            )
        )
        excluded_ids = write_scratch(
            replies.select(*_MESSAGE_KEY).join(positions, _MESSAGE_KEY, "left_anti")
        )
    if excluded_ids.count() > _MAX_BROADCAST_IDS:
        excluded_ids = excluded_ids.hint("merge")
    selected = contents.join(excluded_ids, _MESSAGE_KEY, "left_anti")
    return template.render(
        _join_message_texts(selected, positions), ["tree_id", *_BRANCH_COLUMNS], "depth"
    )


def _deduplicate_messages(df: DataFrame) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in _MESSAGE_KEY))
    return (
        df.groupBy(*_MESSAGE_KEY)
        .agg(F.min(values).alias("least"))
        .select(*_MESSAGE_KEY, "least.*")
    )


def _build_ancestor_tables(
    replies: DataFrame, scratch: ScratchSpace
) -> list[DataFrame]:
    """Build one ancestor table per pointer-jumping iteration.

    Table k has the ``length`` and ``score`` of the last 2^k messages of a path, and the ``ancestor`` preceding them.
    A message appears in every table up to the first where that ancestor is null, meaning its path is complete.
    """
    ancestor_tables = [
        replies.selectExpr(
            *_MESSAGE_KEY, "parent_id AS ancestor", "1L AS length", "score"
        )
    ]
    n_pending = ancestor_tables[0].where("ancestor IS NOT NULL").count()
    while n_pending:
        pending = ancestor_tables[-1].where("ancestor IS NOT NULL")
        ancestor_paths = union_all(
            _get_complete_paths(ancestor_tables), pending
        ).selectExpr(
            "tree_id",
            "message_id AS ancestor",
            "struct(ancestor, length, score) AS above",
        )
        extended_paths = lookup_join(
            pending, ancestor_paths, ["tree_id", "ancestor"], "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "above.ancestor",
            "length + coalesce(above.length, 0) AS length",
            "score + coalesce(above.score, 0) AS score",
        )
        ancestor_tables.append(scratch.write(extended_paths))
        prev_n_pending = n_pending
        n_pending = ancestor_tables[-1].where("ancestor IS NOT NULL").count()
        # Every iteration completes at least one path, unless all remaining paths lead into cycles.
        if n_pending == prev_n_pending:
            break
    return ancestor_tables


def _get_complete_paths(ancestor_tables: list[DataFrame]) -> DataFrame:
    return union_all(*ancestor_tables).where("ancestor IS NULL")


def _select_top_leaves(
    replies: DataFrame, ancestor_tables: list[DataFrame], branches: int
) -> DataFrame:
    parents = replies.selectExpr("tree_id", "parent_id AS message_id").distinct()
    leaves = _get_complete_paths(ancestor_tables).join(
        parents, _MESSAGE_KEY, "left_anti"
    )
    scored = leaves.selectExpr(
        *_MESSAGE_KEY,
        "length AS depth",
        "message_id AS leaf_id",
        "score / length AS branch_score",
    )
    # Spark also applies the rank limit before the shuffle, so a tree's task gets only a few leaves per partition.
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("branch_score"), desc("depth"), "leaf_id"
    )
    return scored.withColumn("branch_rank", row_number().over(rank_window)).where(
        col("branch_rank") <= branches
    )


def _expand_branches(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its branch, with the message's ``depth`` (1 for the root)."""
    positions = leaves
    for level in reversed(range(len(ancestor_tables) - 1)):
        self_and_ancestor = f"array(struct(message_id, depth), struct(ancestor AS message_id, depth - {2**level} AS depth))"
        joined = positions.join(
            ancestor_tables[level].select(*_MESSAGE_KEY, "ancestor"),
            _MESSAGE_KEY,
            "left",
        )
        positions = joined.selectExpr(
            "tree_id", *_BRANCH_COLUMNS, f"inline({self_and_ancestor})"
        ).where("depth > 0")
    return positions


def _join_message_texts(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Join the selected messages to their branch positions per tree, so that texts are shuffled only by ``tree_id``."""

    def collect_by_tree(df: DataFrame, output_col: str) -> DataFrame:
        sorted_by_id = sort_array(collect_list(struct(*df.columns[1:])))
        return df.groupBy("tree_id").agg(sorted_by_id.alias(output_col))

    positions_by_message = positions.groupBy(*_MESSAGE_KEY).agg(
        collect_list(struct(*_BRANCH_COLUMNS, "depth")).alias("places")
    )
    return (
        collect_by_tree(messages, "message")
        .join(collect_by_tree(positions_by_message, "use").hint("merge"), "tree_id")
        .selectExpr("tree_id", "inline(arrays_zip(message, use))")
        .selectExpr("tree_id", "message.role", "message.text", "inline(use.places)")
    )
