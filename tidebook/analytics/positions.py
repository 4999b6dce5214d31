"""Liquidity position balances, valuation and ownership.

A position is keyed by pool, locker, salt and tick range. Ownership is tracked through the token whose
emitter is the locker and whose ID is the salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    struct,
)

from tidebook.analytics.pools import latest_price_events, price_events
from tidebook.config import ZERO_ADDRESS
from tidebook.functions.amounts import coalesce_zero
from tidebook.functions.prices import (
    price_at_tick,
    token0_per_liquidity,
    token1_per_liquidity,
)
from tidebook.functions.sides import SIDES, explode_sides
from tidebook.operators.joins import lookup_join, salted_lookup_join, union_all
from tidebook.operators.ordered import BY_EVENT, last_non_null, with_running_aggregates
from tidebook.sources.schemas import (
    PAIR_KEY,
    POOL_KEY,
    POSITION_KEY,
    POSITION_TOKEN_KEY,
)
from tidebook.sources.tables import (
    Tables,
    enrich_pool_aggregates,
    join_positions_by_pool,
    with_day,
    with_block_time,
)

_POSITION_TOKEN_KEY = ("locker", "salt")


def fee_collections(tables: Tables) -> DataFrame:
    """Return fee collection events with their position key and amounts as ``fees0`` and ``fees1``."""
    column_mapping = {"owner": "locker", "delta0": "fees0", "delta1": "fees1"}
    collections = tables["position_fees_collected"].withColumnsRenamed(column_mapping)
    return collections.select(
        *POSITION_KEY, "block_number", "event_id", "fees0", "fees1"
    )


def _transfers(tables: Tables) -> DataFrame:
    return tables["position_transfers"].selectExpr(
        "emitter AS locker", "token_id AS salt", "event_id", "to_address"
    )


def _with_holder(positions: DataFrame, tables: Tables) -> DataFrame:
    holders = (
        _transfers(tables)
        .groupBy(*_POSITION_TOKEN_KEY)
        .agg(max_by("to_address", "event_id").alias("holder"))
    )
    return lookup_join(positions, holders, _POSITION_TOKEN_KEY, "left").select(
        *positions.columns, "holder"
    )


def _aggregate_positions(tables: Tables) -> DataFrame:
    """Sum each position's liquidity, deposits, withdrawals and collected fees in a single aggregation."""
    measure_exprs = {
        "liquidity": "liquidity_delta",
        **{f"deposited{side}": f"greatest(delta{side}, 0)" for side in SIDES},
        **{f"withdrawn{side}": f"greatest(0 - delta{side}, 0)" for side in SIDES},
    }
    updates = tables["position_updates"].selectExpr(
        *POSITION_KEY,
        "event_id",
        *(f"{sql} AS {name}" for name, sql in measure_exprs.items()),
    )
    return (
        union_all(updates, fee_collections(tables))
        .groupBy(*POSITION_KEY)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in (*measure_exprs, "fees0", "fees1")
            ),
            F.max("event_id").alias("last_event_id"),
        )
    )


def _with_holdings(positions: DataFrame, pools: DataFrame, tables: Tables) -> DataFrame:
    """Join ``pools`` and convert each position's liquidity to ``amount0`` and ``amount1`` at the pool's ``tick``."""
    lower = col("lower_bound")
    upper = col("upper_bound")
    clamped_tick = greatest(lower, least("tick", upper))
    liquidity = greatest(col("liquidity").cast("double"), lit(0.0))
    return join_positions_by_pool(positions, pools, tables).withColumns(
        {
            "amount0": liquidity * token0_per_liquidity(clamped_tick, upper),
            "amount1": liquidity * token1_per_liquidity(lower, clamped_tick),
        }
    )


def position_balances(tables: Tables) -> DataFrame:
    """Return each position's liquidity, deposits, withdrawals, collected fees and current holder."""
    return _with_holder(_aggregate_positions(tables), tables)


def position_returns(tables: Tables) -> DataFrame:
    """Compare each position's holdings, withdrawals and collected fees with the buy-and-hold value of its deposits.

    All values are denominated in token1 at the pool's current price.
    """

    def value_in_token1(prefix: str) -> Column:
        return col(f"{prefix}0").cast("double") * price_at_tick(col("tick")) + col(
            f"{prefix}1"
        ).cast("double")

    return (
        _with_holdings(
            _aggregate_positions(tables),
            latest_price_events(price_events(tables), "tick"),
            tables,
        )
        .select(
            *POSITION_KEY,
            value_in_token1("deposited").alias("hold_value"),
            value_in_token1("amount").alias("open_value"),
            value_in_token1("withdrawn").alias("withdrawn_value"),
            value_in_token1("fees").alias("fees_value"),
        )
        .where("hold_value > 0")
        .withColumn(
            "return_ratio",
            expr("(open_value + withdrawn_value + fees_value) / hold_value"),
        )
    )


def wallet_portfolios(tables: Tables) -> DataFrame:
    """Sum each wallet's token holdings across its open positions at current pool prices, excluding fees."""
    open_positions = (
        tables["position_updates"]
        .groupBy(*POSITION_KEY)
        .agg(F.sum("liquidity_delta").alias("liquidity"))
        .where("liquidity > 0")
    )
    owned_positions = _with_holder(open_positions, tables).where(
        col("holder") != ZERO_ADDRESS
    )
    pools = enrich_pool_aggregates(
        latest_price_events(price_events(tables), "tick"), tables, *PAIR_KEY
    )
    return (
        _with_holdings(owned_positions, pools, tables)
        .select("holder", explode_sides("token", "amount"))
        .groupBy("holder", "token")
        .agg(count("*").alias("position_count"), F.sum("amount").alias("amount"))
    )


def ownership_history(tables: Tables) -> DataFrame:
    """Return ownership intervals per position token. ``has_gap`` is true if the next sender is not the holder."""
    transfers = with_block_time(tables["position_transfers"], tables)
    transfer = struct(
        "event_id",
        "block_time",
        "from_address",
        (col("to_address") == ZERO_ADDRESS).alias("burns"),
    )
    return (
        with_running_aggregates(
            transfers,
            POSITION_TOKEN_KEY,
            BY_EVENT.reversed(),
            next=last_non_null(transfer).before(),
        )
        .where(col("to_address") != ZERO_ADDRESS)
        .selectExpr(
            "event_id AS from_event_id",
            *POSITION_TOKEN_KEY,
            "to_address AS holder",
            "block_time AS from_time",
            "next.event_id AS to_event_id",
            "next.block_time AS to_time",
            "CASE WHEN next.burns THEN 'burn' WHEN NOT next.burns THEN 'transfer' END AS ended_by",
            "(next.from_address != to_address) IS TRUE AS has_gap",
        )
    )


def fees_by_holder(tables: Tables) -> DataFrame:
    """Sum collected fees by token and by holder at collection time, falling back to the position's owner (locker)."""
    timeline = union_all(
        fee_collections(tables).where("fees0 > 0 OR fees1 > 0"), _transfers(tables)
    )
    collections = (
        with_running_aggregates(
            timeline,
            _POSITION_TOKEN_KEY,
            BY_EVENT,
            recipient=last_non_null("to_address"),
        )
        .where("to_address IS NULL")
        .withColumn(
            "holder", coalesce(nullif("recipient", lit(ZERO_ADDRESS)), "locker")
        )
    )
    return (
        salted_lookup_join(
            collections,
            tables["pool_keys"],
            [POOL_KEY],
            ["event_id"],
            census=tables["position_fees_collected"],
        )
        .select("holder", POOL_KEY, explode_sides("token", "fees"))
        .where("fees > 0")
        .groupBy("holder", "token")
        .agg(
            F.sum("fees").alias("fees"),
            count("*").alias("payment_count"),
            count_distinct(POOL_KEY).alias("pool_count"),
        )
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Group wallets into cohorts by first mint date and compute the share that minted again on each later day."""
    mints = tables["position_transfers"].where(
        (col("from_address") == ZERO_ADDRESS) & (col("to_address") != ZERO_ADDRESS)
    )
    # Both windows have at most one row per day in each partition. Every wallet is active on its cohort's
    # first day, so the maximum of active_wallets is the cohort size.
    return (
        with_day(mints, tables)
        .groupBy("to_address", "day")
        .agg(count("*").alias("mints"))
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("to_address")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_wallets"), F.sum("mints").alias("mint_count"))
        .withColumn(
            "cohort_size",
            F.max("active_wallets").over(Window.partitionBy("cohort_day")),
        )
        .selectExpr(
            "cohort_day",
            "day_offset",
            "cohort_size",
            "active_wallets",
            "mint_count",
            "active_wallets / cohort_size AS retention",
        )
    )
