"""Analytics for TWAMM orders, which sell a token at a constant rate between a start time and an end time.

Sale rates are units per second scaled by 2^32. Orders are executed lazily on-chain; each
execution event reports the pool's total sale rates as of its block time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tidebook.analytics.pools import last_event_ids, price_events
from tidebook.functions.amounts import decimal_lit, floor_div, split_high_low
from tidebook.functions.prices import price_at_tick
from tidebook.functions.sides import SIDES
from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.ordered import (
    Order,
    running_sum,
    last_non_null,
    running_min,
    with_running_aggregates,
)
from tidebook.session import write_scratch
from tidebook.sources.schemas import AMOUNT_TYPE, POOL_KEY
from tidebook.sources.tables import Tables, head_time, join_by_pool, with_block_time

RATE_SCALE = 2**32

# Ordering for rows that are unique per pool and timestamp. Each bucket spans about three days.
_BY_CHANGE_TIME = Order("microsecond", 38)
# Ordering for a pool's ticks (at most one per second) and order boundaries. Each bucket spans about an hour.
_BY_TICK_TIME = Order("second", 12)

_ORDER_KEY = [POOL_KEY, "owner", "salt", "start_time", "end_time"]


def last_executions(tables: Tables) -> DataFrame:
    """Return the ``execution_id``, ``execution_time`` and sale rates of each pool's latest execution."""
    execution = struct(
        "event_id", "block_number", "token0_sale_rate", "token1_sale_rate"
    )
    latest = (
        tables["twamm_virtual_order_executions"]
        .groupBy(POOL_KEY)
        .agg(F.max(execution).alias("last"))
    )
    return with_block_time(latest.select(POOL_KEY, "last.*"), tables).selectExpr(
        POOL_KEY,
        "event_id AS execution_id",
        "block_time AS execution_time",
        "token0_sale_rate",
        "token1_sale_rate",
    )


def sale_rates(tables: Tables) -> DataFrame:
    """Return the current sale rates, and the last event that set them, for each pool with an execution.

    Starts from the latest execution's rates and adds later order updates that were active at its execution time.
    """
    executions = last_executions(tables)
    active_updates = (
        join_by_pool(tables["twamm_order_updates"], executions)
        .where(
            "event_id > execution_id AND start_time <= execution_time AND execution_time < end_time"
        )
        .groupBy(POOL_KEY)
        .agg(
            *(F.sum(f"sale_rate_delta{side}").alias(f"added{side}") for side in SIDES),
            F.max("event_id").alias("last_update_id"),
        )
    )
    return executions.join(active_updates, POOL_KEY, "left").selectExpr(
        POOL_KEY,
        *(
            f"token{side}_sale_rate + coalesce(added{side}, 0) AS token{side}_sale_rate"
            for side in SIDES
        ),
        "execution_time AS last_virtual_execution_time",
        "greatest(execution_id, last_update_id) AS last_event_id",
    )


def with_pool_activity(rates: DataFrame, activity: DataFrame) -> DataFrame:
    """Advance ``last_event_id`` from :func:`sale_rates` to the pool's latest swap or position event, if newer."""
    joined = rates.join(
        activity.selectExpr(POOL_KEY, "last_event_id AS activity_id"), POOL_KEY, "left"
    )
    return joined.withColumn(
        "last_event_id", greatest("last_event_id", "activity_id")
    ).drop("activity_id")


def twamm_pool_states(tables: Tables) -> DataFrame:
    """Return each pool's :func:`sale_rates` with its latest state-changing event of any type."""
    return with_pool_activity(sale_rates(tables), last_event_ids(tables))


def _net_rate_changes(tables: Tables) -> DataFrame:
    return (
        tables["twamm_order_updates"]
        .selectExpr("*", "stack(2, start_time, 1, end_time, -1) AS (change_time, sign)")
        .groupBy(POOL_KEY, "change_time")
        .agg(
            *(
                expr(f"sum(sale_rate_delta{side} * sign) AS net_sale_rate_delta{side}")
                for side in SIDES
            )
        )
        .where("net_sale_rate_delta0 != 0 OR net_sale_rate_delta1 != 0")
    )


def sale_rate_schedule(tables: Tables) -> DataFrame:
    """Return all past and scheduled sale rate changes per pool, with the effective rates after each change."""
    changes = _net_rate_changes(tables).withColumn(
        "microsecond", unix_micros("change_time")
    )
    rates = {
        f"sale_rate{side}": running_sum(f"net_sale_rate_delta{side}") for side in SIDES
    }
    return with_running_aggregates(changes, [POOL_KEY], _BY_CHANGE_TIME, **rates).drop(
        "microsecond"
    )


def future_sale_rate_deltas(tables: Tables) -> DataFrame:
    """Return the sale rate changes scheduled after each pool's latest execution."""
    changes = _net_rate_changes(tables)
    upcoming = lookup_join(changes, last_executions(tables), [POOL_KEY]).where(
        "change_time > execution_time"
    )
    return upcoming.select(*changes.columns)


def _amount_sold(rate: Column, seconds: Column) -> Column:
    """Compute the aggregate ``floor(sum(rate * seconds) / 2^32)``, keeping intermediate products within 38 digits."""
    scale = decimal_lit(RATE_SCALE)
    high, low = split_high_low(rate, scale)
    return F.sum(high * seconds) + floor_div(F.sum(low * seconds), scale)


def _seconds_between(start: str, end: str) -> Column:
    return expr(f"greatest(unix_seconds({end}) - unix_seconds({start}), 0)")


def order_progress(tables: Tables) -> DataFrame:
    """Return each order's sold amount, remaining amount and status as of the latest block."""
    elapsed_seconds = _seconds_between(
        "greatest(start_time, block_time)", "least(end_time, now)"
    )
    remaining_seconds = _seconds_between("greatest(start_time, now)", "end_time")
    rates = [col(f"sale_rate_delta{side}") for side in SIDES]
    status = """
        CASE
            WHEN sale_rate0 <= 0 AND sale_rate1 <= 0 THEN 'cancelled'
            WHEN end_time <= now THEN 'ended'
            WHEN start_time > now THEN 'scheduled'
            ELSE 'active'
        END
    """
    return (
        with_block_time(tables["twamm_order_updates"], tables)
        .withColumn("now", head_time(tables))
        .groupBy(*_ORDER_KEY, "now")
        .agg(
            *(F.sum(rates[side]).alias(f"sale_rate{side}") for side in SIDES),
            *(
                _amount_sold(rates[side], elapsed_seconds).alias(f"sold{side}")
                for side in SIDES
            ),
            *(
                _amount_sold(rates[side], remaining_seconds).alias(f"remaining{side}")
                for side in SIDES
            ),
        )
        .withColumn("status", expr(status))
        .drop("now")
    )


def execution_quality(tables: Tables) -> DataFrame:
    """Compare each order's realised price up to its last withdrawal with the pool's mean price over that period.

    An order that sells both tokens produces one row per ``side``. The mean price comes from the pool's
    time-weighted average tick, excluding seconds with no known tick.
    """
    order_side_keys = [*_ORDER_KEY, "side"]

    def unpivot_sides(table: str, prefix: str) -> DataFrame:
        unpivoted = tables[table].selectExpr(
            "*", f"stack(2, 0, {prefix}0, 1, {prefix}1) AS (side, value)"
        )
        return with_block_time(unpivoted.where("value != 0"), tables)

    proceeds = (
        unpivot_sides("twamm_proceeds_withdrawals", "amount")
        .groupBy(*order_side_keys)
        .agg(
            F.sum("value").alias("proceeds"),
            least("end_time", F.max("block_time")).alias("until"),
        )
        .where("proceeds > 0")
    )
    sold_amount = _amount_sold(col("value"), _seconds_between("since", "until"))
    orders = write_scratch(
        lookup_join(
            unpivot_sides("twamm_order_updates", "sale_rate_delta"),
            proceeds,
            order_side_keys,
        )
        .withColumn("since", greatest("start_time", "block_time"))
        .groupBy(*order_side_keys, "proceeds", "until")
        .agg(sold_amount.cast(AMOUNT_TYPE).alias("sold"), F.min("since").alias("since"))
        .where("sold > 0")
    )
    boundaries = orders.selectExpr(
        "*",
        "stack(2, unix_seconds(since), -1, unix_seconds(until), 1) AS (second, sign)",
    )
    mean_tick = expr(
        "try_divide(double(sum(sign * tick_seconds)), sum(sign * priced_seconds))"
    )
    return (
        _with_tick_integrals(boundaries, tables)
        .groupBy(*order_side_keys, "sold", "proceeds")
        .agg(
            expr("double(proceeds) / double(sold) AS price"),
            price_at_tick(mean_tick * (1 - 2 * col("side"))).alias("market_price"),
        )
        .withColumn("quality", col("price") / col("market_price"))
    )


def _with_tick_integrals(time_points: DataFrame, tables: Tables) -> DataFrame:
    """Add the pool's cumulative tick and the number of seconds with a known tick before each row's ``second``.

    Both come from running aggregates over tick changes, which avoids joining orders to their pool's swaps.
    """
    prices = (
        price_events(tables)
        .groupBy(POOL_KEY, "block_number")
        .agg(max_by("tick", "event_id").alias("tick"))
    )
    ticks = write_scratch(
        with_block_time(
            lookup_join(prices, time_points.select(POOL_KEY).distinct(), [POOL_KEY]),
            tables,
        )
        .groupBy(POOL_KEY, unix_seconds("block_time").alias("second"))
        .agg(max_by("tick", "block_number").cast(AMOUNT_TYPE).alias("tick"))
    )
    changes = with_running_aggregates(
        ticks, [POOL_KEY], _BY_TICK_TIME, previous=last_non_null("tick").before()
    )
    changes = changes.selectExpr(
        POOL_KEY, "second", "tick - coalesce(previous, 0) AS change"
    )
    aggregates = {
        "tick": running_sum("change"),
        "offset": running_sum(col("change") * col("second")),
        "first_second": running_min(when(isnotnull("change"), col("second"))),
    }
    # A tick change contributes zero at its own second, so ties with time points need no tie-breaker.
    return (
        with_running_aggregates(
            union_all(changes, time_points), [POOL_KEY], _BY_TICK_TIME, **aggregates
        )
        .where("change IS NULL")
        .selectExpr(
            "*",
            "tick * second - offset AS tick_seconds",
            "second - first_second AS priced_seconds",
        )
    )
