"""Pool liquidity distribution by tick.

A position with liquidity L adds L to the net liquidity of its lower tick, subtracts L from that of
its upper tick, and adds L to the total liquidity of both. These sums are linear, so an update can
be reverted by applying it with the opposite sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tidebook.operators.ordered import (
    BY_TICK,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.operators.shuffles import pack_columns, unpack_columns
from tidebook.sources.schemas import POOL_KEY
from tidebook.sources.tables import Tables

NET_LIQUIDITY_COL = "net_liquidity_delta_diff"
TOTAL_LIQUIDITY_COL = "total_liquidity_on_tick"


def tick_sums(updates: DataFrame, pool_column: str = POOL_KEY) -> DataFrame:
    """Sum net and total liquidity by pool and tick in a single pass, dropping rows where both are zero."""
    sums = (
        pack_columns(updates, [pool_column])
        .selectExpr(
            pool_column,
            "liquidity_delta",
            "stack(2, lower_bound, liquidity_delta, upper_bound, 0 - liquidity_delta) AS (tick, net)",
        )
        .groupBy(pool_column, "tick")
        .agg(
            F.sum("net").alias(NET_LIQUIDITY_COL),
            F.sum("liquidity_delta").alias(TOTAL_LIQUIDITY_COL),
        )
        .where(f"{NET_LIQUIDITY_COL} != 0 OR {TOTAL_LIQUIDITY_COL} != 0")
    )
    return unpack_columns(sums, [pool_column])


def tick_liquidity(tables: Tables) -> DataFrame:
    """Return net and total liquidity for the ticks at which a pool's active liquidity changes."""
    return tick_sums(tables["position_updates"]).where(f"{NET_LIQUIDITY_COL} != 0")


def liquidity_segments(ticks: DataFrame) -> DataFrame:
    """Compute the active liquidity between consecutive ticks with nonzero net liquidity.

    A pool's net liquidity sums to zero, so the liquidity above a tick is the negated sum over all higher ticks.
    A single descending pass therefore yields both the liquidity and the segment's end tick.
    """
    liquidity_deltas = ticks.where(f"{NET_LIQUIDITY_COL} != 0").select(
        POOL_KEY, "tick", NET_LIQUIDITY_COL
    )
    return with_running_aggregates(
        liquidity_deltas,
        [POOL_KEY],
        BY_TICK.reversed(),
        tick_end=last_non_null("tick").before(),
        above=running_sum(NET_LIQUIDITY_COL).before(),
    ).selectExpr(
        POOL_KEY,
        "tick AS tick_start",
        "tick_end",
        "0 - coalesce(above, 0) AS liquidity",
    )


def reorg_tick_adjustments(versions: DataFrame) -> DataFrame:
    """Compute the changes to tick sums caused by re-executing position updates after chain reorgs.

    ``versions`` contains the decoded updates from all deliveries, whether or not they are still live. Each
    version supersedes the previous one, so the net adjustment is the last version minus the first.
    """
    version = struct(
        "seq",
        "transaction_index",
        "pool_id",
        "lower_bound",
        "upper_bound",
        "liquidity_delta",
    )
    changes = (
        versions.groupBy("transaction_hash", "event_index")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .where("first != last")
        .selectExpr("stack(2, first, -1, last, 1) AS (version, sign)")
        .selectExpr(
            "version.pool_id",
            "version.lower_bound",
            "version.upper_bound",
            "version.liquidity_delta * sign AS liquidity_delta",
        )
    )
    return tick_sums(changes, "pool_id").withColumnsRenamed(
        {NET_LIQUIDITY_COL: "net_change", TOTAL_LIQUIDITY_COL: "total_change"}
    )
