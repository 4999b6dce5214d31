"""Market statistics for pools and pairs: 24-hour stats, volatility, yields, rankings and candles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lag,
    lead,
    log,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tidebook.analytics.pools import latest_price_events, price_events
from tidebook.analytics.rollups import (
    block_pair_deltas,
    hourly_volume_by_token,
    rounded_prices,
    tvl_delta_by_token,
)
from tidebook.functions.amounts import abs_amount, coalesce_zero
from tidebook.functions.prices import LOG_TICK, price_at_sqrt_ratio
from tidebook.functions.sides import SIDES, explode_sides
from tidebook.functions.times import DAY, HOUR, period_number, timestamp_lit
from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.ranges import get_containing_nodes, get_covering_nodes
from tidebook.operators.shuffles import pack_columns, unpack_columns
from tidebook.session import materialize
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import (
    Tables,
    filter_blocks_since,
    enrich_pool_aggregates,
    get_head_timestamp,
    with_hour,
)

VOLATILITY_WINDOW = 7 * DAY


def priced_swaps(tables: Tables) -> DataFrame:
    """Return swaps whose tick is a valid price. A swap that exhausts the liquidity can end at any tick."""
    return tables["swaps"].where("liquidity_after != 0")


def _first_recent_hour(now: int) -> int:
    return math.ceil((now - DAY) / HOUR) * HOUR


def pool_stats_from_rollups(
    pool_keys: DataFrame,
    volume: DataFrame,
    tvl: DataFrame,
    now: int,
    tvl_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute each pool's volume, fees and TVL change over the hours starting within 24 hours of ``now``.

    ``volume`` and ``tvl`` are the hourly rollups, and ``now`` is in Unix seconds. Total TVL covers the
    full history. If ``tvl_totals`` supplies those totals, the rollups only need to cover the last day.
    """
    is_recent = col("hour") >= timestamp_lit(_first_recent_hour(now))
    alias_templates = {
        "volume": "volume{}_24h",
        "fees": "fees{}_24h",
        "delta": "tvl{}_total",
        "recent": "tvl{}_delta_24h",
    }
    tvl_deltas = tvl.withColumn("recent", when(is_recent, col("delta")))
    if tvl_totals is not None:
        tvl_deltas = union_all(tvl_deltas.drop("delta"), tvl_totals)
    by_token = (
        pack_columns(union_all(volume.where(is_recent), tvl_deltas))
        .groupBy(POOL_KEY, "token")
        .agg(*(F.sum(measure).alias(measure) for measure in alias_templates))
    )
    return unpack_columns(
        pack_columns(pool_keys)
        .join(by_token, POOL_KEY, "left")
        .groupBy(POOL_KEY)
        .agg(
            *(
                coalesce_zero(
                    expr(f"sum(IF(token = token{side}, {measure}, NULL))")
                ).alias(template.format(side))
                for measure, template in alias_templates.items()
                for side in SIDES
            )
        )
    )


def last_24h_pool_stats(tables: Tables) -> DataFrame:
    """Compute :func:`pool_stats_from_rollups` directly from the event tables, as of the latest block."""
    now = get_head_timestamp(tables)
    first_hour = _first_recent_hour(now)
    volume = hourly_volume_by_token(filter_blocks_since(tables, first_hour))
    # The hour is only used to tell recent changes from older ones, so two time buckets per pool are enough.
    tvl = tvl_delta_by_token(
        tables,
        when(col("hour") >= timestamp_lit(first_hour), timestamp_lit(first_hour)),
    )
    return pool_stats_from_rollups(tables["pool_keys"], volume, tvl, now)


def volatility_from_prices(prices: DataFrame, now: int) -> DataFrame:
    """Compute each pair's realized volatility (root sum of squared log returns) from hourly prices in the week up to ``now``.

    Per the published definition, the week's first price is discarded and ``observation_count``
    counts the remaining prices, which is one more than the number of returns.
    """
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("hour")
    return unpack_columns(
        pack_columns(prices)
        .where(
            col("hour").between(
                timestamp_lit(now - VOLATILITY_WINDOW), timestamp_lit(now)
            )
        )
        .select(
            *PAIR_KEY,
            row_number().over(pair_window).alias("place"),
            log(col("price") / lag("price").over(pair_window)).alias("log_return"),
        )
        .where("place > 2")
        .groupBy(*PAIR_KEY)
        .agg(
            expr("sqrt(sum(log_return * log_return)) AS realized_volatility"),
            expr("count(*) + 1 AS observation_count"),
        )
        .withColumn(
            "volatility_in_ticks",
            floor(col("realized_volatility") / LOG_TICK).cast("int"),
        )
    )


def realized_volatility(tables: Tables) -> DataFrame:
    """Compute :func:`volatility_from_prices` directly from the event tables, as of the latest block."""
    now = get_head_timestamp(tables)
    recent_deltas = block_pair_deltas(
        filter_blocks_since(tables, now - VOLATILITY_WINDOW)
    )
    return volatility_from_prices(rounded_prices(recent_deltas), now)


def pool_fee_apr(tables: Tables) -> DataFrame:
    """Compute each pool's fee APR: annualized 24-hour fees divided by TVL, both valued in token1 at the current price."""
    return (
        last_24h_pool_stats(tables)
        .where("tvl0_total >= 0 AND tvl1_total >= 0")
        .join(latest_price_events(price_events(tables), "sqrt_ratio"), POOL_KEY)
        .withColumn("price", price_at_sqrt_ratio(col("sqrt_ratio")))
        .selectExpr(
            POOL_KEY,
            "price",
            "double(tvl0_total) * price + double(tvl1_total) AS tvl_value",
            "double(fees0_24h) * price + double(fees1_24h) AS fees_value",
        )
        .where("tvl_value > 0")
        .withColumn("apr", expr("365 * fees_value / tvl_value"))
    )


def top_pools_by_token(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` pools by turnover for each token, with their share of the token's total turnover."""
    turnover_sums = [
        F.sum(abs_amount(col(f"delta{side}"))).alias(f"turnover{side}")
        for side in SIDES
    ]
    by_pool = enrich_pool_aggregates(
        tables["swaps"].groupBy(POOL_KEY).agg(*turnover_sums), tables, *PAIR_KEY
    )
    turnovers = by_pool.select(POOL_KEY, explode_sides("token", "turnover")).where(
        "turnover > 0"
    )
    token_totals = turnovers.groupBy("token").agg(
        F.sum(col("turnover").cast("double")).alias("market")
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a token's pools.
    rank_window = Window.partitionBy("token").orderBy(desc("turnover"), POOL_KEY)
    return (
        turnovers.withColumn("pool_rank", row_number().over(rank_window))
        .where(col("pool_rank") <= top_n)
        .join(token_totals, "token")
        .selectExpr(
            "token",
            "pool_rank",
            POOL_KEY,
            "turnover",
            "double(turnover) / market AS share",
        )
    )


def hourly_candles(tables: Tables) -> DataFrame:
    """Compute an OHLC candle for each pool and hour in which it traded."""
    return (
        with_hour(priced_swaps(tables), tables)
        .groupBy(POOL_KEY, "hour")
        .agg(
            min_by("tick_after", "event_id").alias("open_tick"),
            F.max("tick_after").alias("high_tick"),
            F.min("tick_after").alias("low_tick"),
            max_by("tick_after", "event_id").alias("close_tick"),
            max_by(price_at_sqrt_ratio(col("sqrt_ratio_after")), "event_id").alias(
                "close_price"
            ),
            *(
                F.sum(abs_amount(col(f"delta{side}"))).alias(f"volume{side}")
                for side in SIDES
            ),
            count("*").alias("swap_count"),
        )
    )


def cross_pool_spread(tables: Tables) -> DataFrame:
    """Compute the price spread across a pair's pools at the end of each hour in which the pair traded.

    A pool's close is valid until its next one. Instead of being forward-filled into every hour, closes
    are aggregated into a segment tree over the hours, and each trading hour joins to the nodes containing it.
    """
    hourly_closes = (
        with_hour(priced_swaps(tables), tables)
        .groupBy(POOL_KEY, period_number("hour", HOUR).alias("hour"))
        .agg(max_by("tick_after", "event_id").cast("bigint").alias("tick"))
        .withColumn(
            "next_hour", lead("hour").over(Window.partitionBy(POOL_KEY).orderBy("hour"))
        )
    )
    closes = materialize(enrich_pool_aggregates(hourly_closes, tables, *PAIR_KEY))
    multi_pool_pairs = (
        closes.groupBy(*PAIR_KEY)
        .agg(
            F.min("hour").alias("first_hour"),
            (F.max("hour") + 1).alias("end_hour"),
            expr("count_if(next_hour IS NULL) AS pools"),
        )
        .where("pools >= 2")
    )
    closes = lookup_join(closes, multi_pool_pairs, PAIR_KEY)
    low_high_aggregates = (F.min("low").alias("low"), F.min("high").alias("high"))
    node_stats = (
        closes.select(
            *PAIR_KEY,
            struct("tick", POOL_KEY).alias("low"),
            struct((-col("tick")).alias("negated_tick"), POOL_KEY).alias("high"),
            inline(get_covering_nodes("hour", "coalesce(next_hour, end_hour)")),
        )
        .groupBy(*PAIR_KEY, "level", "index")
        .agg(count("*").alias("pool_count"), *low_high_aggregates)
    )
    trading_hours = closes.select(
        *PAIR_KEY, "hour", "first_hour", "end_hour"
    ).distinct()
    return (
        trading_hours.select(
            *PAIR_KEY,
            "hour",
            inline(get_containing_nodes("hour", "first_hour", "end_hour - first_hour")),
        )
        .join(node_stats, [*PAIR_KEY, "level", "index"])
        .groupBy(*PAIR_KEY, "hour")
        .agg(F.sum("pool_count").alias("pool_count"), *low_high_aggregates)
        .where("pool_count >= 2")
        .selectExpr(
            *PAIR_KEY,
            f"timestamp_seconds(hour * {HOUR}) AS hour",
            "pool_count",
            f"low.{POOL_KEY} AS low_pool",
            f"high.{POOL_KEY} AS high_pool",
            "-high.negated_tick - low.tick AS spread_ticks",
        )
    )
