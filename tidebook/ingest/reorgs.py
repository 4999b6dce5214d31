"""Resolve chain reorganisations to determine which delivered blocks are canonical.

No sequential replay is needed: a delivered block is *orphaned* if and only if a later message has
a rollback point (``cut``) at or below its block number, and *live* otherwise. Only message headers
are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, isnotnull, struct

from tidebook.ingest.messages import block_hash, select_headers
from tidebook.operators.joins import union_all
from tidebook.operators.ordered import (
    BY_SEQ,
    last_non_null,
    running_min,
    with_running_aggregates,
)
from tidebook.operators.ranges import get_containing_nodes, get_covering_nodes
from tidebook.session import materialize


def _get_rollback_points(messages: DataFrame, *columns: Column | str) -> DataFrame:
    return select_headers(messages, *columns).where("cut IS NOT NULL")


def compute_liveness(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per data message with its ``seq``, the given header columns, and a ``live`` flag."""
    return (
        with_running_aggregates(
            _get_rollback_points(messages, *columns),
            [],
            BY_SEQ.reversed(),
            later_cut=running_min("cut").before(),
        )
        .where("is_delivery")
        .withColumn("live", expr("later_cut IS NULL OR later_cut > cut"))
        .drop("cut", "is_delivery", "later_cut")
    )


def resolve_reorgs(messages: DataFrame) -> DataFrame:
    """Return one row per data message with its block, a ``live`` flag, and the first message that orphaned it.

    A block is orphaned by the first later rollback whose range, between two consecutive rollback
    points, contains its block number. Rollbacks are matched to orphaned blocks on the nodes of a
    segment tree over block numbers, so even deep or repeated reorganisations produce at most a
    logarithmic number of rows each.
    """
    rollback_points = materialize(
        with_running_aggregates(
            _get_rollback_points(messages, block_hash(), "block_time"),
            [],
            BY_SEQ.reversed(),
            successor=last_non_null(struct("seq", "cut")).before(),
            later_cut=running_min("cut").before(),
            negated_peak=running_min(-col("cut")),
        )
    )
    rollback_nodes = rollback_points.where("successor.cut <= cut").select(
        "seq",
        col("successor.seq").alias("fall_seq"),
        inline(get_covering_nodes("successor.cut", "(cut + 1)")),
    )
    orphan_nodes = rollback_points.where("is_delivery AND later_cut <= cut").select(
        "seq",
        inline(
            get_containing_nodes(
                "cut", lowest_start="later_cut", widest="1 - negated_peak - later_cut"
            )
        ),
    )
    # A block orphaned by its direct successor has the same seq as that rollback, so the rollback must sort first.
    rollbacks_first = BY_SEQ.then("is_fall").reversed()
    all_nodes = union_all(rollback_nodes, orphan_nodes).withColumn(
        "is_fall", isnotnull("fall_seq")
    )
    orphaned_by = (
        with_running_aggregates(
            all_nodes,
            ["level", "index"],
            rollbacks_first,
            next_fall=running_min("fall_seq"),
        )
        .where("NOT is_fall")
        .groupBy("seq")
        .agg(F.min("next_fall").alias("orphaned_by_seq"))
    )
    return (
        rollback_points.where("is_delivery")
        .join(orphaned_by, "seq", "left")
        .selectExpr(
            "seq",
            "cut AS block_number",
            "block_hash",
            "block_time",
            "orphaned_by_seq IS NULL AS live",
            "orphaned_by_seq",
        )
    )
