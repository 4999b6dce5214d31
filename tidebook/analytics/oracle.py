"""Analytics over price oracle snapshots, which store cumulative tick-seconds and seconds per liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from tidebook.functions.amounts import coalesce_zero
from tidebook.functions.digits import join_as_double, split_digits
from tidebook.functions.times import HOUR
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import Order, last_non_null, with_running_aggregates
from tidebook.sources.schemas import AMOUNT_TYPE, POOL_KEY
from tidebook.sources.tables import Tables

# Assumes at most one snapshot per second. Each range bucket covers about three days.
_BY_SNAPSHOT_TIME = Order("second", 18)


def oracle_pool_states(tables: Tables) -> DataFrame:
    """Return the latest snapshot timestamp for each pool whose extension is the oracle for its token1."""
    latest_snapshots = (
        tables["oracle_snapshots"]
        .groupBy(col("emitter").alias("extension"), col("token").alias("token1"))
        .agg(F.max("snapshot_block_timestamp").alias("last_snapshot_block_timestamp"))
    )
    return lookup_join(
        tables["pool_keys"], latest_snapshots, ["extension", "token1"]
    ).select(POOL_KEY, "last_snapshot_block_timestamp")


def _snapshot_intervals(tables: Tables) -> DataFrame:
    """Return the intervals between consecutive snapshots of each series, with the exact deltas of both accumulators."""
    series_keys = ["emitter", "token"]
    high, low = split_digits(col("snapshot_seconds_per_liquidity_cumulative"))
    accumulators = struct(
        col("snapshot_tick_cumulative").cast(AMOUNT_TYPE).alias("ticks"),
        high.alias("high"),
        low.alias("low"),
    )
    snapshots = (
        tables["oracle_snapshots"]
        .groupBy(*series_keys, col("snapshot_block_timestamp").alias("second"))
        .agg(max_by(accumulators, "event_id").alias("sums"))
    )
    return (
        with_running_aggregates(
            snapshots,
            series_keys,
            _BY_SNAPSHOT_TIME,
            start=last_non_null("second").before(),
            earlier=last_non_null("sums").before(),
        )
        .where("start IS NOT NULL")
        .selectExpr(
            *series_keys,
            "start",
            "second AS end",
            *(
                f"sums.{field} - earlier.{field} AS {field}"
                for field in ("ticks", "high", "low")
            ),
        )
    )


def hourly_averages(tables: Tables) -> DataFrame:
    """Compute the time-weighted mean tick and harmonic mean liquidity for each hour fully covered by a series.

    The accumulators grow linearly between snapshots. They can be far larger than their deltas, so they
    are subtracted exactly, and only the two intervals that cross an hour's boundaries are prorated.
    """
    hours = sequence(floor(col("start") / HOUR), floor((col("end") - 1) / HOUR))
    hourly_overlaps = (
        _snapshot_intervals(tables)
        .withColumn("hour", explode(hours))
        .withColumn(
            "seconds",
            expr(f"least(end, (hour + 1) * {HOUR}) - greatest(start, hour * {HOUR})"),
        )
    )
    is_full_interval = expr("seconds = end - start")
    proration_factor = when(is_full_interval, 0.0).otherwise(
        expr("seconds / (end - start)")
    )
    hourly_totals = hourly_overlaps.groupBy("emitter", "token", "hour").agg(
        F.sum("seconds").alias("covered"),
        *(
            coalesce_zero(F.sum(when(is_full_interval, col(field)))).alias(field)
            for field in ("ticks", "high", "low")
        ),
        F.sum(proration_factor * col("ticks").cast("double")).alias("prorated_ticks"),
        F.sum(proration_factor * join_as_double(col("high"), col("low"))).alias(
            "prorated_growth"
        ),
    )
    seconds_per_liquidity = join_as_double(col("high"), col("low")) + col(
        "prorated_growth"
    )
    return hourly_totals.where(col("covered") == HOUR).select(
        "emitter",
        "token",
        timestamp_seconds(col("hour") * HOUR).alias("hour"),
        ((col("ticks").cast("double") + col("prorated_ticks")) / HOUR).alias(
            "mean_tick"
        ),
        when(
            seconds_per_liquidity > 0, HOUR * 2.0**128 / seconds_per_liquidity
        ).alias("mean_liquidity"),
    )
