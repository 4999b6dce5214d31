"""Reference price per pair and market depth around that price."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    log1p,
    pmod,
    rint,
    when,
    xxhash64,
)

from tidebook.analytics.market import priced_swaps
from tidebook.analytics.ticks import liquidity_segments, tick_liquidity
from tidebook.functions.amounts import FEE_SCALE
from tidebook.functions.prices import (
    LOG_TICK,
    token0_per_liquidity,
    token1_per_liquidity,
)
from tidebook.functions.times import HOUR, truncate_to_hour, add_seconds
from tidebook.operators.joins import (
    is_auto_broadcast_enabled,
    is_broadcastable,
    lookup_join,
)
from tidebook.operators.ordered import (
    BY_TICK,
    running_sum,
    with_running_aggregates,
    total,
)
from tidebook.operators.shuffles import (
    SHARD_COLUMN,
    pack_columns,
    estimate_task_count,
    unpack_columns,
)
from tidebook.session import write_scratch
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import Tables, enrich_pool_aggregates, with_block_time

# The 41 distances from the reference price, from 0.005% to about 10%.
DEPTH_PERCENTS = tuple(0.00005 * 1.21**level for level in range(41))

# Depth is defined with a sqrt price step of 1.0000005, which differs slightly from sqrt(1.000001), the exact step per tick.
_LOG_SQRT_STEP = math.log1p(5e-7)

# Caps the row count of the broadcast table (two integers per row) used to prefilter old swaps.
_POOL_HASH_BUCKETS = 2**20


def pair_median_tick(
    tables: Tables, priced_blocks: DataFrame | None = None
) -> DataFrame:
    """Compute the exact median tick over each pair's last hour of trading; ``reference_tick`` is rounded half to even.

    The median is computed from a tick histogram, so no single task holds all of a pair's swaps. Passing
    ``priced_blocks`` (the blocks in which each pool has a priced swap) skips the first of two scans of the swaps.
    """
    tables = {
        name: pack_columns(tables[name]) for name in ("blocks", "pool_keys", "swaps")
    }
    swaps = priced_swaps(tables)
    priced_blocks = swaps if priced_blocks is None else pack_columns(priced_blocks)
    last_blocks = priced_blocks.groupBy(POOL_KEY).agg(
        F.max("block_number").alias("block_number")
    )
    pools = write_scratch(
        enrich_pool_aggregates(with_block_time(last_blocks, tables), tables, *PAIR_KEY)
    )
    last_swap_times = pools.groupBy(*PAIR_KEY).agg(
        F.max("block_time").alias("last_swap_time")
    )
    # The earliest block across each hour and the previous one is a lower bound that prunes most swaps before the block time join.
    first_blocks = (
        tables["blocks"]
        .withColumn(
            "hour",
            explode(
                array(
                    truncate_to_hour("block_time"),
                    add_seconds(truncate_to_hour("block_time"), HOUR),
                )
            ),
        )
        .groupBy("hour")
        .agg(F.min("block_number").alias("first_block"))
    )
    pairs = lookup_join(
        last_swap_times.withColumn("hour", truncate_to_hour("last_swap_time")),
        first_blocks,
        ["hour"],
    )
    in_last_hour = col("block_time") >= add_seconds("last_swap_time", -HOUR)
    recent_pools = (
        lookup_join(pools, pairs, PAIR_KEY)
        .where(in_last_hour)
        .select(POOL_KEY, *PAIR_KEY, "last_swap_time", "first_block")
    )
    histogram = (
        with_block_time(
            _join_swaps_from_first_block(swaps, write_scratch(recent_pools)), tables
        )
        .where(in_last_hour)
        .groupBy(*PAIR_KEY, "last_swap_time", col("tick_after").alias("tick"))
        .agg(count("*").alias("swaps"))
    )
    return unpack_columns(
        with_running_aggregates(
            histogram,
            PAIR_KEY,
            BY_TICK,
            through=running_sum("swaps"),
            swap_count=total("swaps"),
        )
        .where("2 * (through - swaps) <= swap_count AND swap_count <= 2 * through")
        .groupBy(*PAIR_KEY, "last_swap_time", "swap_count")
        .agg(avg("tick").alias("median_tick"))
        .withColumn("reference_tick", rint("median_tick").cast("int"))
    )


def _join_swaps_from_first_block(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Join each pool to its swaps at or after ``first_block``, without shuffling older swaps.

    If ``pools`` is too large to broadcast, it is hashed into a fixed number of buckets, and the
    minimum ``first_block`` per bucket is broadcast to prefilter the swaps.
    """
    if is_auto_broadcast_enabled(swaps.sparkSession) and not is_broadcastable(pools):
        bucket = pmod(F.hash(POOL_KEY), lit(_POOL_HASH_BUCKETS)).alias("slot")
        lower_bounds = broadcast(
            pools.groupBy(bucket).agg(F.min("first_block").alias("bound"))
        )
        swaps = (
            swaps.select("*", bucket)
            .join(lower_bounds, "slot")
            .where("block_number >= bound")
        )
    return lookup_join(swaps, pools, [POOL_KEY]).where("block_number >= first_block")


def _levels() -> Column:
    """Return a generator column with one row per depth level, including its distance in ticks (``reach``)."""
    level_structs = (
        f"named_struct('depth_level', {level}, 'depth_percent', {percent!r}D, 'reach', {_percent_to_ticks(percent)})"
        for level, percent in enumerate(DEPTH_PERCENTS)
    )
    return inline(expr(f"array({', '.join(level_structs)})"))


def _percent_to_ticks(percent: float) -> int:
    return math.floor(math.log1p(percent) / LOG_TICK)


def _band_overlaps(tick_distance_sql: str) -> dict[str, Column]:
    """Intersect a segment with the bands below and above the reference tick, excluding ticks within the fee.

    ``greatest`` and ``least`` skip nulls, so without a reference tick both bands are unbounded.
    """
    return {
        "below_start": expr(f"greatest(tick_start, reference - {tick_distance_sql})"),
        "below_end": expr("least(tick_end, reference - fee_ticks)"),
        "above_start": expr("greatest(tick_start, reference + fee_ticks)"),
        "above_end": expr(f"least(tick_end, reference + {tick_distance_sql})"),
    }


def depth_from_ticks(
    tables: Tables, ticks: DataFrame, medians: DataFrame, num_buckets: int = 1
) -> DataFrame:
    """Compute the token amounts available in each pool within each depth level of its pair's reference tick.

    Token1 is held below the price and token0 above it. Levels that fall within the pool's fee are excluded.

    Segments are shuffled before being exploded by level. All pools in a partition share the same ``xxhash64``
    modulo ``num_buckets``, so the result can be written to a table with that many buckets without another shuffle.
    """
    num_tasks = estimate_task_count(
        ticks.sparkSession, tables["pool_keys"].count() * len(DEPTH_PERCENTS)
    )
    num_shards = num_buckets * math.ceil(num_tasks / num_buckets)
    fee_ticks = ceil(log1p(col("fee").cast("double") / float(FEE_SCALE)) / LOG_TICK)
    pools = lookup_join(
        pack_columns(tables["pool_keys"]), pack_columns(medians), PAIR_KEY, "left"
    ).select(
        POOL_KEY,
        fee_ticks.alias("fee_ticks"),
        col("reference_tick").cast("bigint").alias("reference"),
    )
    overlaps_below = expr("below_start < below_end")
    overlaps_above = expr("above_start < above_end")
    liquidity = col("liquidity").cast("double")
    amount0 = liquidity * token0_per_liquidity(
        col("above_start"), col("above_end"), _LOG_SQRT_STEP
    )
    amount1 = liquidity * token1_per_liquidity(
        col("below_start"), col("below_end"), _LOG_SQRT_STEP
    )
    return unpack_columns(
        lookup_join(
            liquidity_segments(pack_columns(ticks)).where("liquidity != 0"),
            pools,
            [POOL_KEY],
        )
        .withColumns(
            {
                "liquidity": liquidity,
                **_band_overlaps(str(_percent_to_ticks(DEPTH_PERCENTS[-1]))),
            }
        )
        .where(overlaps_below | overlaps_above)
        .withColumn(SHARD_COLUMN, pmod(xxhash64(POOL_KEY), lit(num_shards)).cast("int"))
        .repartitionById(num_shards, SHARD_COLUMN)
        .select("*", _levels())
        .withColumns(_band_overlaps("reach"))
        .where(expr("fee_ticks < reach") & (overlaps_below | overlaps_above))
        .groupBy(
            SHARD_COLUMN,
            POOL_KEY,
            "depth_level",
            "depth_percent",
            isnotnull("reference").alias("has_reference_price"),
        )
        .agg(
            F.sum(when(overlaps_above, amount0).otherwise(0.0)).alias("depth0"),
            F.sum(when(overlaps_below, amount1).otherwise(0.0)).alias("depth1"),
        )
        # Avoid `floor`: it returns a bigint, which these amounts would overflow.
        .selectExpr(
            POOL_KEY,
            "depth_level",
            "depth_percent",
            "rint(depth0) - IF(rint(depth0) > depth0, 1, 0) AS depth0",
            "rint(depth1) - IF(rint(depth1) > depth1, 1, 0) AS depth1",
            "has_reference_price",
        )
    )


def market_depth(tables: Tables) -> DataFrame:
    """Compute :func:`depth_from_ticks` directly from the event tables."""
    return depth_from_ticks(tables, tick_liquidity(tables), pair_median_tick(tables))
