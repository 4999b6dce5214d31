"""Trade analytics: price impact, routes, arbitrage, sandwich attacks and just-in-time liquidity.

Window partitions and collected lists in this module span one block or transaction, so chain limits bound their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
    shiftright,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from tidebook.analytics.pools import price_events
from tidebook.analytics.positions import fee_collections
from tidebook.config import DEFAULT_CONTRACTS, Contracts
from tidebook.functions.amounts import abs_amount, negate, coalesce_zero
from tidebook.functions.sides import (
    SIDES,
    explode_sides,
    input_side_value,
    output_side_value,
)
from tidebook.operators.joins import union_all
from tidebook.operators.ordered import BY_SECOND, last_non_null, with_running_aggregates
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY, POSITION_KEY
from tidebook.sources.tables import (
    Tables,
    enrich_pool_aggregates,
    head_time,
    with_pool_columns,
    with_block_time,
)

MARKOUT_HORIZONS = {"markout_5m": 300, "markout_1h": 3600}


def swap_markouts(tables: Tables) -> DataFrame:
    """Compute each swap's price impact and its markout at each horizon, in ticks.

    Each swap is also emitted as a quote row backdated by each horizon. The tick one horizon after a swap
    is then the latest such quote, so a single ordered pass computes the impact and both markouts.
    """
    horizons_sql = ", ".join(
        f"{horizon}" for horizon in (0, *MARKOUT_HORIZONS.values())
    )
    timeline = (
        with_block_time(price_events(tables), tables)
        .selectExpr(
            "*",
            f"explode(IF(kind = 'swap', array({horizons_sql}), array(0))) AS horizon",
        )
        .selectExpr(
            POOL_KEY,
            "event_id",
            "tick",
            "horizon",
            "kind = 'swap' AS is_swap",
            "horizon = 0 AS is_event",
            "unix_seconds(block_time) - horizon AS second",
        )
    )

    def tick_for_horizon(horizon: int) -> Column:
        return when(col("horizon") == horizon, col("tick"))

    future_ticks = {
        name: last_non_null(tick_for_horizon(horizon))
        for name, horizon in MARKOUT_HORIZONS.items()
    }
    quotes_first_order = BY_SECOND.then("is_event", "event_id")
    return (
        with_running_aggregates(
            timeline,
            [POOL_KEY],
            quotes_first_order,
            tick_before=last_non_null(tick_for_horizon(0)).before(),
            **future_ticks,
        )
        .where("is_event AND is_swap")
        .withColumn("now", unix_seconds(head_time(tables)))
        .selectExpr(
            "event_id",
            POOL_KEY,
            "tick_before",
            "bigint(tick) - tick_before AS impact_ticks",
            *(
                f"IF(second + {horizon} <= now, bigint({name}) - tick, NULL) AS {name}"
                for name, horizon in MARKOUT_HORIZONS.items()
            ),
        )
    )


def swap_routes(tables: Tables) -> DataFrame:
    """Summarize each transaction's swap route: its input, pools, output and route type (``shape``)."""
    hop = struct(
        "event_id",
        POOL_KEY,
        input_side_value("token").alias("token_in"),
        input_side_value("delta").alias("amount_in"),
        output_side_value("token").alias("token_out"),
        negate(output_side_value("delta")).alias("amount_out"),
    )
    route_type_sql = """
        CASE
            WHEN size(hops) = 1 THEN 'single'
            WHEN slice(hops.token_in, 2, size(hops)) != slice(hops.token_out, 1, size(hops) - 1) THEN 'mixed'
            WHEN hops[0].token_in = element_at(hops, -1).token_out THEN 'cycle'
            ELSE 'path'
        END
    """
    return (
        with_pool_columns(tables["swaps"], tables, *PAIR_KEY)
        .groupBy("transaction_hash")
        .agg(sort_array(collect_list(hop)).alias("hops"))
        .selectExpr(
            "transaction_hash",
            "bigint(size(hops)) AS hop_count",
            f"hops.{POOL_KEY} AS pools",
            "hops[0].token_in AS token_in",
            "hops[0].amount_in AS amount_in",
            "element_at(hops, -1).token_out AS token_out",
            "element_at(hops, -1).amount_out AS amount_out",
            f"{route_type_sql} AS shape",
        )
    )


def arbitrage_transactions(tables: Tables) -> DataFrame:
    """Return profits for lockers whose swaps in one transaction net a gain in at least one token and a loss in none."""
    trade_key = ["transaction_hash", "locker"]
    by_pool = (
        with_pool_columns(tables["swaps"], tables, *PAIR_KEY)
        .groupBy(*trade_key, POOL_KEY, *PAIR_KEY)
        .agg(
            *(F.sum(f"delta{side}").alias(f"delta{side}") for side in SIDES),
            count("*").alias("swaps"),
            F.min("event_id").alias("event_id"),
        )
    )
    trade_window = Window.partitionBy(*trade_key)
    return (
        # Repartition by trade key so the per-token aggregation and the window share one shuffle.
        by_pool.repartition(*trade_key)
        .select(*trade_key, "swaps", "event_id", explode_sides("token", "delta"))
        .groupBy(*trade_key, "token")
        .agg(
            negate(F.sum("delta")).alias("profit"),
            F.sum("swaps").alias("swap_sides"),
            count("*").alias("pool_sides"),
            F.min("event_id").alias("event_id"),
        )
        .select(
            *trade_key,
            "token",
            "profit",
            shiftright(F.sum("swap_sides").over(trade_window), 1).alias("swap_count"),
            shiftright(F.sum("pool_sides").over(trade_window), 1).alias("pool_count"),
            F.min("event_id").over(trade_window).alias("first_event_id"),
            F.min("profit").over(trade_window).alias("worst"),
        )
        .where("swap_count >= 2 AND worst >= 0 AND profit > 0")
        .drop("worst")
    )


def sandwich_attacks(tables: Tables) -> DataFrame:
    """Find swaps that one other locker immediately front-ran in the same direction and back-ran in the opposite one."""
    block_window = Window.partitionBy("block_number", POOL_KEY).orderBy("event_id")
    swap = struct("event_id", "transaction_hash", "locker", "delta0", "delta1")
    return (
        tables["swaps"]
        .withColumns(
            {
                "front": lag(swap).over(block_window),
                "back": lead(swap).over(block_window),
            }
        )
        .where("""
            front.locker = back.locker AND front.locker != locker
            AND transaction_hash NOT IN (front.transaction_hash, back.transaction_hash)
            AND front.transaction_hash != back.transaction_hash
            AND delta0 != 0 AND sign(front.delta0) = sign(delta0) AND sign(back.delta0) = -sign(delta0)
        """)
        .selectExpr(
            "event_id AS victim_event_id",
            "front.event_id AS front_event_id",
            "back.event_id AS back_event_id",
            POOL_KEY,
            "front.locker AS attacker",
            "locker AS victim",
            *(
                f"0 - (front.delta{side} + back.delta{side}) AS profit{side}"
                for side in SIDES
            ),
        )
    )


def sandwich_exposure(
    tables: Tables, contracts: Contracts = DEFAULT_CONTRACTS
) -> DataFrame:
    """Compute the share of sandwiched swaps by pool extension, to evaluate the MEV-resist extension."""
    counts = (
        union_all(
            tables["swaps"].selectExpr(POOL_KEY, "1 AS swaps"),
            sandwich_attacks(tables).selectExpr(POOL_KEY, "1 AS victims"),
        )
        .groupBy(POOL_KEY)
        .agg(count("swaps").alias("swaps"), count("victims").alias("victims"))
    )
    return (
        enrich_pool_aggregates(counts, tables, "extension")
        .groupBy(
            "extension", (col("extension") == contracts.mev_resist).alias("mev_resist")
        )
        .agg(
            count("*").alias("pool_count"),
            F.sum("swaps").alias("swap_count"),
            F.sum("victims").alias("victim_count"),
        )
        .withColumn("victim_share", col("victim_count") / col("swap_count"))
    )


def _round_trips(tables: Tables) -> DataFrame:
    """Find deposits exactly reversed by the position's next update in the same block, with the fees collected in between."""
    block_window = Window.partitionBy("block_number", *POSITION_KEY).orderBy("event_id")
    fee_columns = [f"fees{side}" for side in SIDES]
    updates = tables["position_updates"].select(
        *POSITION_KEY, "block_number", "event_id", "liquidity_delta"
    )
    return (
        union_all(updates, fee_collections(tables))
        .withColumns(
            {
                name: F.sum(coalesce_zero(name)).over(block_window)
                for name in fee_columns
            }
        )
        .where("liquidity_delta IS NOT NULL")
        .withColumn(
            "add",
            lag(struct("event_id", "liquidity_delta", *fee_columns)).over(block_window),
        )
        .where("add.liquidity_delta > 0 AND liquidity_delta = 0 - add.liquidity_delta")
        .selectExpr(
            "add.event_id AS add_event_id",
            "event_id AS remove_event_id",
            POOL_KEY,
            "block_number",
            "locker",
            "add.liquidity_delta AS liquidity",
            *(f"{name} - add.{name} AS {name}" for name in fee_columns),
        )
    )


def jit_liquidity(tables: Tables) -> DataFrame:
    """Find liquidity added before swaps and removed in the same block, with the swap volume and collected fees.

    Swap totals are the difference between the block's running sums at the remove and add events.
    """
    pool_block_key = ["block_number", POOL_KEY]
    round_trips = _round_trips(tables)
    boundary_events = round_trips.select(
        *pool_block_key,
        struct(*round_trips.columns).alias("trip"),
        expr("stack(2, add_event_id, -1, remove_event_id, 1) AS (event_id, sign)"),
    )
    swap_measures = {
        "swap_count": lit(1),
        **{f"volume{side}": abs_amount(col(f"delta{side}")) for side in SIDES},
    }
    swaps = (
        tables["swaps"]
        .join(round_trips, pool_block_key, "left_semi")
        .withColumns(swap_measures)
    )
    block_window = Window.partitionBy(*pool_block_key).orderBy("event_id")
    return (
        union_all(
            boundary_events, swaps.select(*pool_block_key, "event_id", *swap_measures)
        )
        .withColumns(
            {
                name: F.sum(coalesce_zero(name)).over(block_window)
                for name in swap_measures
            }
        )
        .where("sign IS NOT NULL")
        .groupBy("trip")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in swap_measures))
        .where("swap_count > 0")
        .select(
            *(
                f"trip.{name}"
                for name in (
                    "add_event_id",
                    "remove_event_id",
                    POOL_KEY,
                    "locker",
                    "liquidity",
                )
            ),
            *swap_measures,
            "trip.fees0",
            "trip.fees1",
        )
    )
