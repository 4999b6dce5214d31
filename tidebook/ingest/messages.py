"""Stream message classification.

A *delivery* is a ``data`` message with a block; a *rollback* is an ``invalidate`` message with a cursor.
Both have a rollback point, ``cut``: the lowest block number deleted before any inserts. All other
messages are ignored. Rows with the same ``seq`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, lower, when

from tidebook.operators.ordered import BY_SEQ, last_non_null, with_running_aggregates

IS_DELIVERY = (
    "(msg_type = 'data' AND block_number IS NOT NULL AND block_time IS NOT NULL)"
)
IS_HEAD = "(production <=> 'live')"
ROLLBACK_FROM_SQL = f"CASE WHEN {IS_DELIVERY} THEN block_number WHEN msg_type = 'invalidate' THEN cursor_order_key + 1 END"

MISSING_HASH = "0x" + "0" * 64


def block_hash() -> Column:
    return coalesce(lower("block_hash"), lit(MISSING_HASH)).alias("block_hash")


def select_headers(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated message headers, without logs: ``seq``, ``cut``, ``is_delivery`` and the given columns."""
    return messages.select(
        "seq",
        expr(f"{ROLLBACK_FROM_SQL} AS cut"),
        expr(f"{IS_DELIVERY} AS is_delivery"),
        *columns,
    ).distinct()


def classify_messages(messages: DataFrame) -> DataFrame:
    """Return each message's action (block, rollback or ignore), rollback point and resulting cursor."""
    cursor_update = when(isnotnull("cut"), col("cursor_order_key"))
    with_cursor = with_running_aggregates(
        select_headers(messages, "msg_type", "cursor_order_key"),
        [],
        BY_SEQ,
        cursor_after=last_non_null(cursor_update),
    )
    return with_cursor.selectExpr(
        "seq",
        "msg_type",
        "CASE WHEN is_delivery THEN 'block' WHEN cut IS NOT NULL THEN 'rollback' ELSE 'ignore' END AS action",
        "cut",
        "cursor_after",
    )
