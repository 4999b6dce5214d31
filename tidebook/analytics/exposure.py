"""Time in range and fees earned for each position while it was open.

For each position, both reports aggregate the pool's history over a tick range and a time
interval. ``compute_running_bound_sums`` derives this from running sums at the range's two bounds,
in reverse chronological order, which avoids joining positions to swaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    log10,
    max_by,
    unix_seconds,
    when,
)

from tidebook.analytics.pools import price_events
from tidebook.functions.amounts import FEE_SCALE, coalesce_zero
from tidebook.functions.sides import SIDES, input_side, input_side_value
from tidebook.operators.joins import union_all
from tidebook.operators.ordered import (
    BY_EVENT,
    BY_SECOND,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.operators.ranges import compute_running_bound_sums
from tidebook.session import materialize
from tidebook.sources.schemas import AMOUNT_TYPE, POOL_KEY, POSITION_KEY
from tidebook.sources.tables import (
    Tables,
    head_time,
    join_positions_by_pool,
    with_block_time,
)

# A swap's input per unit of liquidity is stored as a fixed-point integer of 14 to 24 digits, in a band
# covering 10 orders of magnitude. Sums within a band are exact and fit 10^14 swaps without overflow.
_BAND_WIDTH = 10
_SIGNIFICANT_DIGITS = 14


def _explode_signed_bounds() -> Column:
    """Explode a range into its two bounds, signed so that their "at or above" sums add up to the in-range sum."""
    return expr("stack(2, lower_bound, 1, upper_bound, -1) AS (tick, bound_sign)")


def _open_close_transitions(tables: Tables) -> DataFrame:
    """Return one row per position and second with updates; ``turn`` is 1 if it opened, -1 if it closed, else 0."""
    deltas_by_second = (
        with_block_time(tables["position_updates"], tables)
        .groupBy(*POSITION_KEY, unix_seconds("block_time").alias("second"))
        .agg(F.sum("liquidity_delta").alias("change"))
    )
    return with_running_aggregates(
        deltas_by_second, POSITION_KEY, BY_SECOND, liquidity=running_sum("change")
    ).selectExpr(
        *POSITION_KEY, "second", "int(liquidity > 0) - int(liquidity > change) AS turn"
    )


def _tick_durations(tables: Tables, split_points: DataFrame) -> DataFrame:
    """Return the ``seconds`` a pool spent at ``tick`` per interval ending at ``second``, also split at ``split_points``."""
    prices = with_block_time(price_events(tables), tables).select(
        POOL_KEY, unix_seconds("block_time").alias("second"), "event_id", "tick"
    )
    boundaries = (
        union_all(prices, split_points)
        .groupBy(POOL_KEY, "second")
        .agg(max_by("tick", "event_id").alias("new_tick"))
    )
    return (
        with_running_aggregates(
            boundaries,
            [POOL_KEY],
            BY_SECOND,
            since=last_non_null("second").before(),
            tick=last_non_null("new_tick").before(),
        )
        .where("tick IS NOT NULL")
        .selectExpr(POOL_KEY, "second", "tick", "second - since AS seconds")
    )


def seconds_in_range_after(
    transitions: DataFrame, tables: Tables, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return partial ``seconds`` that sum to each transition's ``turn`` times its time in range from ``second`` to ``now``.

    ``transitions`` needs those three columns, the pool key and both bounds. It is read twice; only ``passthrough_columns`` are kept.
    """
    tick_intervals = materialize(
        _tick_durations(
            tables,
            transitions.select(
                POOL_KEY, explode(array("second", "now")).alias("second")
            ),
        )
    )
    # An interval ending at a transition's timestamp precedes it, so the transition sorts first in reverse order.
    reverse_order = BY_SECOND.then("is_bound").reversed()
    bounds = transitions.select(
        *passthrough_columns, "second", "turn", _explode_signed_bounds()
    )
    in_range = compute_running_bound_sums(
        bounds, tick_intervals, [POOL_KEY], reverse_order, ["seconds"]
    ).where("is_bound")
    return in_range.selectExpr(
        *passthrough_columns, "turn * bound_sign * seconds AS seconds"
    )


def time_in_range(tables: Tables) -> DataFrame:
    """Compute how many seconds each position was open, and for how many of those the price was in its range.

    Opening a position adds all time up to the latest block, and closing it subtracts the remainder.
    """
    transitions = materialize(
        _open_close_transitions(tables).withColumn(
            "now", unix_seconds(head_time(tables))
        )
    )
    in_range = seconds_in_range_after(
        transitions.where("turn != 0"), tables, POSITION_KEY
    )
    return (
        union_all(
            transitions.selectExpr(
                *POSITION_KEY, "turn * (now - second) AS seconds_open"
            ),
            in_range.withColumnRenamed("seconds", "seconds_in_range"),
        )
        .groupBy(*POSITION_KEY)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("seconds_open", "seconds_in_range")
            )
        )
    )


def _inputs_per_liquidity(tables: Tables) -> DataFrame:
    """Compute each swap's input per unit of liquidity, as fixed-point ``units`` scaled by its magnitude ``band``.

    Subtracting floating-point running sums would lose small swaps that follow very large ones.
    """
    ratio = input_side_value("delta").cast("double") / col("liquidity_after").cast(
        "double"
    )
    band = (
        when(col("ratio") != 0, floor(log10(F.abs("ratio")) / _BAND_WIDTH))
        .otherwise(-1)
        .cast("int")
    )
    return (
        tables["swaps"]
        .where("liquidity_after > 0")
        .select(
            POOL_KEY,
            "event_id",
            col("tick_after").alias("tick"),
            input_side().alias("side"),
            ratio.alias("ratio"),
        )
        .withColumn("band", band)
        .withColumns(
            {
                "units": (col("ratio") / _band_scale()).cast(AMOUNT_TYPE),
                "swap_count": lit(1),
            }
        )
        .drop("ratio")
    )


def _band_scale() -> Column:
    return F.pow(10.0, col("band") * _BAND_WIDTH - _SIGNIFICANT_DIGITS)


def _liquidity_interval_boundaries(tables: Tables) -> DataFrame:
    """Return the position updates that start or end an interval of constant, positive liquidity.

    The ``ended`` and ``begun`` structs hold each interval's first event ID and its liquidity.
    """
    updates = tables["position_updates"].select(
        *POSITION_KEY, "event_id", "liquidity_delta"
    )
    return (
        with_running_aggregates(
            updates,
            POSITION_KEY,
            BY_EVENT,
            after=running_sum("liquidity_delta"),
            previous=last_non_null("event_id").before(),
        )
        .selectExpr(
            *POSITION_KEY,
            "event_id",
            "struct(previous AS since, double(after - liquidity_delta) AS liquidity) AS ended",
            "struct(event_id AS since, double(after) AS liquidity) AS begun",
        )
        .where("ended.liquidity > 0 OR begun.liquidity > 0")
    )


def fee_attribution(tables: Tables) -> DataFrame:
    """Attribute each swap's fees to the positions whose range contains its final tick, pro rata by liquidity."""
    partition_keys = [POOL_KEY, "side", "band"]
    swaps = _inputs_per_liquidity(tables)
    # Join fan-out is bounded: a pool has at most two sides times eight bands.
    bounds = join_positions_by_pool(
        _liquidity_interval_boundaries(tables),
        swaps.select(*partition_keys).distinct(),
        tables,
    )
    interval_totals = (
        compute_running_bound_sums(
            materialize(bounds).select("*", _explode_signed_bounds()),
            swaps,
            partition_keys,
            BY_EVENT.reversed(),
            ["units", "swap_count"],
        )
        .where("is_bound AND swap_count IS NOT NULL")
        .selectExpr(
            "*", "stack(2, begun, bound_sign, ended, -bound_sign) AS (spell, sign)"
        )
        .where("spell.liquidity > 0")
        .groupBy(*POSITION_KEY, "side", "band", "spell")
        .agg(
            expr("sum(units * sign) AS units"),
            expr("sum(swap_count * sign) AS swap_count"),
        )
        .withColumn(
            "input_share",
            col("units").cast("double") * _band_scale() * col("spell.liquidity"),
        )
    )
    by_position = (
        union_all(interval_totals, tables["position_updates"].select(*POSITION_KEY))
        .groupBy(*POSITION_KEY)
        .agg(
            coalesce_zero(F.sum("swap_count")).alias("swap_count"),
            *(
                expr(f"sum(IF(side = {side}, input_share, 0)) AS input{side}")
                for side in SIDES
            ),
        )
    )
    return join_positions_by_pool(
        by_position, tables["pool_keys"].select(POOL_KEY, "fee"), tables
    ).selectExpr(
        *POSITION_KEY,
        "swap_count",
        *(
            f"input{side} * double(fee) / {FEE_SCALE}D AS earned{side}"
            for side in SIDES
        ),
    )
