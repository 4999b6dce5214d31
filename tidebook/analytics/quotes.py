"""Swap quotes against current liquidity, routed through a single pool or split across a pair's pools.

Price positions are measured in ticks in the direction of the trade. A pool with fee rate ``f`` is equivalent to a
zero-fee pool with its log price shifted by ``-log(1 - f)`` and its liquidity scaled by ``1 / sqrt(1 - f)``. The
optimal split leaves all pools at the same marginal price, so it equals a trade against the sum of these curves.
No search is needed: each pool and each pair's combined curve is treated as an order book and traversed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    expm1,
    expr,
    least,
    lit,
    log,
    struct,
)

from tidebook.analytics.pools import latest_price_events, price_events
from tidebook.analytics.ticks import liquidity_segments, tick_liquidity
from tidebook.functions.amounts import FEE_SCALE, decimal_lit
from tidebook.functions.prices import LOG_TICK
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import (
    BY_TICK,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.session import write_scratch
from tidebook.sources.schemas import AMOUNT_TYPE, PAIR_KEY, POOL_KEY
from tidebook.sources.tables import Tables, enrich_pool_aggregates

_DIRECTION_KEY = [*PAIR_KEY, "token_in"]
_BOOK_KEY = [*_DIRECTION_KEY, "book"]
_ALL_POOLS = "all"
# Store price positions as an integer tick plus a fraction to keep differences precise at large tick values.
_BY_POSITION = BY_TICK.then("fraction")
# Scaled liquidity is split at this unit and summed as two decimals. With doubles, a small pool's
# liquidity would be lost to rounding when added to a large pool's.
_UNIT = "1e12D"


def swap_quotes(
    tables: Tables, size_percents: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Quote the best output per pair and input token, for trade sizes given as percentages of its largest swap.

    ``single_out`` uses the best single pool and ``split_out`` the optimal split. Input that exceeds
    the available liquidity produces no output.
    """
    trade_sizes = write_scratch(_trade_sizes(tables, size_percents))
    segment_input = least(col("amount_in") - col("spent_before"), "capacity")
    segment_output = (
        segment_input
        / col("sqrt_price")
        / (col("sqrt_price") + segment_input / col("liquidity"))
    )
    best_quotes = (
        lookup_join(_book_segments(tables), trade_sizes, _DIRECTION_KEY)
        .where("spent_before < amount_in")
        .groupBy(*_BOOK_KEY, "size_percent")
        .agg(F.sum(segment_output).alias("returned"))
        .groupBy(*_DIRECTION_KEY, "size_percent")
        .agg(
            expr(f"max(IF(book = '{_ALL_POOLS}', 0, returned)) AS single_out"),
            F.max("returned").alias("split_out"),
        )
    )
    return trade_sizes.join(
        best_quotes, [*_DIRECTION_KEY, "size_percent"], "left"
    ).fillna(0.0, ["single_out", "split_out"])


def _trade_sizes(tables: Tables, size_percents: Sequence[int]) -> DataFrame:
    max_deltas = (
        tables["swaps"]
        .groupBy(POOL_KEY)
        .agg(F.max("delta0").alias("delta0"), F.max("delta1").alias("delta1"))
    )
    return (
        enrich_pool_aggregates(max_deltas, tables, *PAIR_KEY)
        .selectExpr(
            *PAIR_KEY, "stack(2, token0, delta0, token1, delta1) AS (token_in, paid)"
        )
        .where("paid > 0")
        .groupBy(*_DIRECTION_KEY)
        .agg(F.max("paid").cast("double").alias("largest"))
        .withColumn("size_percent", explode(lit(list(size_percents))))
        .selectExpr(
            *_DIRECTION_KEY, "size_percent", "largest * size_percent / 100 AS amount_in"
        )
    )


def _steps(tables: Tables) -> DataFrame:
    """Return each book's liquidity deltas by price position, as ``high`` multiples of ``_UNIT`` and a ``low`` remainder."""
    net_input_ratio = (decimal_lit(FEE_SCALE) - col("fee")).cast("double") / float(
        FEE_SCALE
    )
    pools = tables["pool_keys"].join(
        latest_price_events(price_events(tables), "tick"), POOL_KEY
    )
    pools = pools.select(
        POOL_KEY,
        *PAIR_KEY,
        "tick",
        net_input_ratio.alias("kept"),
        (-log(net_input_ratio) / LOG_TICK).alias("shift"),
    )
    directional_ranges_sql = "stack(2, token0, -least(tick_end, tick), -tick_start, token1, greatest(tick_start, tick), tick_end)"
    return (
        lookup_join(
            liquidity_segments(tick_liquidity(tables)).where("liquidity > 0"),
            pools,
            [POOL_KEY],
        )
        .withColumns(
            {
                name: col(name).cast("bigint")
                for name in ("tick", "tick_start", "tick_end")
            }
        )
        .selectExpr(
            "*",
            "double(liquidity) / sqrt(kept) AS scaled",
            f"{directional_ranges_sql} AS (token_in, near, far)",
        )
        .where("near < far")
        .selectExpr("*", "stack(2, near, 1, far, -1) AS (edge, sign)")
        .withColumn("book", explode(array(POOL_KEY, lit(_ALL_POOLS))))
        .groupBy(
            *_BOOK_KEY,
            expr("edge + floor(shift) AS tick"),
            expr("shift - floor(shift) AS fraction"),
        )
        .agg(
            expr(
                f"sum(CAST(sign * (scaled - scaled % {_UNIT}) / {_UNIT} AS {AMOUNT_TYPE})) AS high"
            ),
            expr(f"sum(CAST(sign * (scaled % {_UNIT}) AS decimal(38, 16))) AS low"),
        )
    )


def _book_segments(tables: Tables) -> DataFrame:
    """Return each book's constant-liquidity segments, with their input capacity and the cumulative input before them."""
    # A book's deltas sum to zero, so the liquidity after a delta is the negated sum of the remaining deltas.
    remaining_sums = {name: running_sum(name).before() for name in ("high", "low")}
    next_position = last_non_null(struct("tick", "fraction")).before()
    width = expr("following.tick - tick + (following.fraction - fraction)")
    segments = (
        with_running_aggregates(
            write_scratch(_steps(tables)),
            _BOOK_KEY,
            _BY_POSITION.reversed(),
            following=next_position,
            **remaining_sums,
        )
        .withColumn("liquidity", expr(f"-(double(high) * {_UNIT} + double(low))"))
        .where("liquidity > 0")
        .withColumn("sqrt_price", exp((col("tick") + col("fraction")) * (LOG_TICK / 2)))
        .withColumn(
            "capacity",
            col("liquidity") * col("sqrt_price") * expm1(width * (LOG_TICK / 2)),
        )
        .drop("following", *remaining_sums)
    )
    cumulative_segments = with_running_aggregates(
        write_scratch(segments),
        _BOOK_KEY,
        _BY_POSITION,
        spent_before=running_sum("capacity").before(),
    )
    return cumulative_segments.fillna(0.0, ["spent_before"])
