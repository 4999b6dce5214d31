"""Views over a backlog's live events, with related routes combined into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, when

from tidebook.functions.amounts import coalesce_zero
from tidebook.functions.pool_keys import split_config
from tidebook.functions.prices import price_at_sqrt_ratio
from tidebook.ingest.backlog import Backlog
from tidebook.ingest.decode import project_to_sell_side
from tidebook.ingest.routes import ORDER_ROUTES
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import (
    BY_EVENT,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.sources.schemas import PAIR_KEY


def swaps(backlog: Backlog) -> DataFrame:
    return backlog.live_events("swaps").select(
        "event_id",
        "block_time",
        "locker",
        "pool_id",
        *PAIR_KEY,
        "delta0",
        "delta1",
        "liquidity_after",
        "sqrt_ratio_after",
        "tick_after",
    )


def pool_initializations(backlog: Backlog) -> DataFrame:
    price = price_at_sqrt_ratio(col("sqrt_ratio"))
    return backlog.live_events("pool_initializations").select(
        "event_id",
        "pool_id",
        *PAIR_KEY,
        *split_config("config"),
        "tick",
        "sqrt_ratio",
        price.alias("price"),
    )


def position_updates(backlog: Backlog) -> DataFrame:
    return backlog.live_events("position_updates").select(
        "event_id",
        "locker",
        "pool_id",
        "salt",
        "lower_bound",
        "upper_bound",
        "liquidity_delta",
        "delta0",
        "delta1",
    )


def pool_fees(backlog: Backlog) -> DataFrame:
    """Return position fee collections and fee donations. Position columns are null for donations."""
    return backlog.live_events(
        "position_fees_collected", "fees_accumulated"
    ).selectExpr(
        "event_id",
        "route",
        "pool_id",
        "owner",
        "salt",
        "lower_bound",
        "upper_bound",
        "coalesce(delta0, amount0) AS amount0",
        "coalesce(delta1, amount1) AS amount1",
    )


def twamm_orders(backlog: Backlog) -> DataFrame:
    """Return order updates and withdrawals, with tokens in pool order and the value in the sell token's column."""
    return backlog.live_events(*ORDER_ROUTES).selectExpr(
        "event_id",
        "route",
        "core_address",
        "pool_id",
        "owner",
        "salt",
        *PAIR_KEY,
        *project_to_sell_side("coalesce(sale_rate_delta, proceeds)", "value"),
        "start_time",
        "end_time",
    )


def twamm_executions(backlog: Backlog) -> DataFrame:
    return backlog.live_events("twamm_virtual_order_executions").select(
        "event_id",
        "block_time",
        "core_address",
        "pool_id",
        *PAIR_KEY,
        "token0_sale_rate",
        "token1_sale_rate",
    )


def oracle_snapshots(backlog: Backlog) -> DataFrame:
    return backlog.live_events("oracle_snapshots").select(
        "event_id",
        "token",
        "snapshot_block_timestamp",
        "snapshot_tick_cumulative",
        "snapshot_seconds_per_liquidity_cumulative",
    )


def token_transfers(backlog: Backlog) -> DataFrame:
    """Return mints, transfers and burns of position and order NFTs."""
    return backlog.live_events("position_transfers", "order_transfers").select(
        "event_id", "route", "token_id", "from_address", "to_address"
    )


def incentives(backlog: Backlog) -> DataFrame:
    """Return incentive funding and refund events, with each drop's funded amount and cumulative refunds to date."""
    drop_key = ["owner", "token", "root"]
    events = backlog.live_events("incentives_funded", "incentives_refunded")
    return with_running_aggregates(
        events,
        drop_key,
        BY_EVENT,
        funded=last_non_null("amount_next"),
        refunded=running_sum("refund_amount"),
    ).select(
        "event_id",
        "route",
        *drop_key,
        coalesce("amount_next", "refund_amount").alias("amount"),
        "funded",
        coalesce_zero("refunded").alias("refunded"),
    )


def admin_events(backlog: Backlog) -> DataFrame:
    """Return protocol fee withdrawals, extension registrations and token wrapper deployments."""
    events = backlog.live_events(
        "protocol_fees_withdrawn", "extension_registrations", "token_wrapper_deployed"
    )
    return events.selectExpr(
        "event_id",
        "route",
        "coalesce(recipient, extension, token_wrapper) AS subject",
        "coalesce(token, underlying_token) AS token",
        "coalesce(amount, unlock_time) AS value",
    )


def order_accounts(backlog: Backlog) -> DataFrame:
    """Return each order's sale rate, total withdrawn proceeds and current holder."""
    order_key = [
        "owner",
        "salt",
        "sell_token",
        "buy_token",
        "fee",
        "start_time",
        "end_time",
    ]
    events = backlog.live_events(*ORDER_ROUTES, "order_transfers")
    accounts = (
        events.where("route != 'order_transfers'")
        .groupBy(*order_key)
        .agg(
            coalesce_zero(F.sum("sale_rate_delta")).alias("sale_rate"),
            coalesce_zero(F.sum("proceeds")).alias("proceeds"),
            max_by("block_time", when(isnotnull("proceeds"), col("event_id"))).alias(
                "last_withdrawal_time"
            ),
        )
    )
    holders = (
        events.where("route = 'order_transfers'")
        .groupBy(col("emitter").alias("owner"), col("token_id").alias("salt"))
        .agg(max_by("to_address", "event_id").alias("holder"))
    )
    return lookup_join(accounts, holders, ["owner", "salt"], "left").withColumn(
        "holder", coalesce("holder", "owner")
    )
