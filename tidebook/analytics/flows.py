"""Per-event contributions to volume, fees, revenue and total value locked (TVL).

Amounts are rounded per event, before any aggregation, to match on-chain rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tidebook.functions.amounts import compute_fee, compute_fee_from_net
from tidebook.functions.sides import SIDES, explode_sides, input_side, input_side_value
from tidebook.operators.joins import SALT_COLUMN, union_all
from tidebook.operators.shuffles import SHARD_COLUMN
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import (
    Tables,
    enrich_pool_aggregates,
    get_facts_with_pool_columns,
    group_by_pool_and_block,
)


def _swap_fees() -> Column:
    return compute_fee(input_side_value("delta"), col("fee"))


def _with_withheld_fee(delta: Column) -> Column:
    return delta + compute_fee_from_net(delta, col("fee"))


def swap_inputs(tables: Tables) -> DataFrame:
    """Return each swap's input ``side`` and ``token``, its input ``volume``, and the ``fees`` charged on it."""
    return get_facts_with_pool_columns(tables, "swaps", *PAIR_KEY, "fee").select(
        *(POOL_KEY, *PAIR_KEY, "block_number", "delta0", "delta1", "liquidity_after"),
        input_side().alias("side"),
        input_side_value("token").alias("token"),
        input_side_value("delta").alias("volume"),
        _swap_fees().alias("fees"),
        lit(1).alias("swap_count"),
    )


def swap_totals(tables: Tables) -> DataFrame:
    """Pre-aggregate swaps for the rollups by pool, block and input side, sorted by pool within partitions.

    The summed deltas preserve the input side. ``fees`` is null for single-swap groups, where it can be derived.
    """
    swaps = tables["swaps"].withColumn("is_priced", expr("liquidity_after != 0"))
    totals = group_by_pool_and_block(
        swaps, tables, "swaps", input_side().alias("side")
    ).agg(
        expr("any(is_priced) AS is_priced"),
        count("*").alias("swap_count"),
        *(F.sum(name).alias(name) for name in ("delta0", "delta1")),
        when(count("*") > 1, F.sum(_swap_fees())).alias("fees"),
    )
    return totals.drop(SALT_COLUMN, "side").sortWithinPartitions(
        POOL_KEY, "block_number"
    )


def donated_fees(tables: Tables) -> DataFrame:
    """Return the ``fees`` donated to pools by ``token``, excluding sides without a positive amount."""
    return (
        get_facts_with_pool_columns(tables, "fees_accumulated", *PAIR_KEY)
        .select(POOL_KEY, "block_number", explode_sides("token", "amount"))
        .where("amount > 0")
        .withColumnRenamed("amount", "fees")
    )


def withdrawal_revenue(tables: Tables) -> DataFrame:
    """Compute protocol ``revenue`` by ``token``: the pool's fee on each withdrawal, rounded up."""
    return revenue_from_updates(
        get_facts_with_pool_columns(tables, "position_updates", *PAIR_KEY, "fee"),
        POOL_KEY,
        "block_number",
    )


def revenue_from_updates(updates: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute :func:`withdrawal_revenue` from updates enriched with their pool's tokens, dropping rows without a ``fee``."""
    return (
        updates.where("delta0 < 0 OR delta1 < 0")
        .select(*passthrough_columns, "fee", explode_sides("token", "delta"))
        .where("delta < 0 AND fee != 0")
        .select(
            *passthrough_columns,
            "token",
            compute_fee_from_net(0 - col("delta"), col("fee")).alias("revenue"),
        )
    )


def tvl_changes(tables: Tables) -> DataFrame:
    """Return each event's change to its pool's TVL as ``delta0`` and ``delta1``, tagged with its ``source``.

    Withdrawals are recorded net of the fee, which also leaves the pool. That fee is rounded
    toward zero here, whereas :func:`withdrawal_revenue` rounds it up.
    """
    key_columns = (POOL_KEY, "block_number")
    is_withdrawal = col("liquidity_delta") < 0
    deltas = {f"delta{side}": col(f"delta{side}") for side in SIDES}
    withdrawals = get_facts_with_pool_columns(tables, "position_updates", "fee").where(
        is_withdrawal
    )
    gross_deltas = (
        _with_withheld_fee(delta).alias(name) for name, delta in deltas.items()
    )
    changes_by_source = {
        "swaps": tables["swaps"].select(*key_columns, *deltas),
        "deposits": tables["position_updates"]
        .where(~is_withdrawal)
        .select(*key_columns, *deltas),
        "withdrawals": withdrawals.select(*key_columns, *gross_deltas),
        "collections": tables["position_fees_collected"].selectExpr(
            *key_columns, *(f"0 - {name} AS {name}" for name in deltas)
        ),
        "donations": tables["fees_accumulated"].selectExpr(
            *key_columns, "amount0 AS delta0", "amount1 AS delta1"
        ),
    }
    return union_all(
        *(
            changes.withColumn("source", lit(source))
            for source, changes in changes_by_source.items()
        )
    )


def ledger_entries(tables: Tables, swap_aggregates: DataFrame) -> DataFrame:
    """Union :func:`swap_totals` with the other events that move tokens, each with its pair, ``source`` and deltas.

    Swaps and position updates also include their pool's ``fee``. Only swaps have a ``swap_count``.
    """
    key_columns = (POOL_KEY, *PAIR_KEY, "block_number")
    update_source_sql = "CASE WHEN liquidity_delta < 0 THEN 'withdrawals' WHEN liquidity_delta >= 0 THEN 'deposits' END AS source"
    return union_all(
        swap_aggregates.withColumn("source", lit("swaps")),
        get_facts_with_pool_columns(
            tables, "position_updates", *PAIR_KEY, "fee"
        ).selectExpr(*key_columns, update_source_sql, "delta0", "delta1", "fee"),
        enrich_pool_aggregates(
            tables["position_fees_collected"], tables, *PAIR_KEY
        ).selectExpr(
            *key_columns,
            "'collections' AS source",
            "0 - delta0 AS delta0",
            "0 - delta1 AS delta1",
        ),
        get_facts_with_pool_columns(tables, "fees_accumulated", *PAIR_KEY).selectExpr(
            *key_columns,
            "'donations' AS source",
            "amount0 AS delta0",
            "amount1 AS delta1",
        ),
    )


def ledger_volume(ledger: DataFrame) -> DataFrame:
    """Derive :func:`swap_inputs` and :func:`donated_fees` from a ledger, avoiding a union that would lose its partitioning."""
    swap_columns = {
        "side": when(col("source") == "swaps", input_side()),
        "fees": when(col("swap_count") == 1, _swap_fees()).otherwise(col("fees")),
    }
    measures = {
        "volume": "IF(side = {0}, delta{0}, NULL)",
        "fees": "CASE WHEN side = {0} THEN fees WHEN source = 'donations' AND delta{0} > 0 THEN delta{0} END",
        "swap_count": "IF(side = {0}, swap_count, NULL)",
    }
    side_columns = {
        f"{name}{side}": expr(template.format(side))
        for name, template in measures.items()
        for side in SIDES
    }
    exploded = (
        ledger.withColumns(swap_columns)
        .withColumns(side_columns)
        .select(SHARD_COLUMN, POOL_KEY, "hour", explode_sides("token", *measures))
    )
    return exploded.where("swap_count IS NOT NULL OR fees IS NOT NULL")


def ledger_tvl_changes(ledger: DataFrame) -> DataFrame:
    """Derive :func:`tvl_changes` from a ledger."""

    def gross_delta(name: str) -> Column:
        return when(
            col("source") == "withdrawals", _with_withheld_fee(col(name))
        ).otherwise(col(name))

    return ledger.where("source IS NOT NULL").withColumns(
        {name: gross_delta(name) for name in ("delta0", "delta1")}
    )
