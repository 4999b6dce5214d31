"""Approximate aggregates using mergeable sketches, whose size is independent of the number of swaps per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    unix_date,
)

from tidebook.functions.sides import input_side_value
from tidebook.operators.joins import union_all
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import Tables, with_day, with_pool_columns

# 2^13 registers give a standard error of about 1.2% and near-exact counts up to several hundred.
_HLL_LOG_REGISTERS = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_activity(tables: Tables) -> DataFrame:
    """Estimate daily distinct transactions and lockers, plus rolling 7-day distinct lockers, per pool and for ``all``.

    Swaps are scanned once. Exchange-wide and weekly estimates are computed by merging the daily sketches.
    """
    sketch_columns = {"transactions": "transaction_hash", "lockers": "locker"}
    by_pool = (
        with_day(tables["swaps"], tables)
        .groupBy(col(POOL_KEY).alias("scope"), "day")
        .agg(
            count("*").alias("swap_count"),
            *(
                hll_sketch_agg(column, _HLL_LOG_REGISTERS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    overall = by_pool.groupBy(lit("all").alias("scope"), "day").agg(
        F.sum("swap_count").alias("swap_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    rolling_window = (
        Window.partitionBy("scope").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return union_all(by_pool, overall).select(
        "scope",
        "day",
        "swap_count",
        *(
            least(hll_sketch_estimate(name), "swap_count").alias(name)
            for name in sketch_columns
        ),
        hll_sketch_estimate(hll_union_agg("lockers").over(rolling_window)).alias(
            "lockers_7d"
        ),
    )


def swap_size_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median and upper quantiles of swap input amounts by input token."""
    quantiles = percentile_approx(
        col("amount").cast("double"), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_pool_columns(tables["swaps"], tables, *PAIR_KEY)
        .select(
            input_side_value("token").alias("token"),
            input_side_value("delta").alias("amount"),
        )
        .where("amount > 0")
        .groupBy("token")
        .agg(
            count("*").alias("swap_count"),
            F.max("amount").alias("max_input"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_traders(tables: Tables, share_denominator: int = 1000) -> DataFrame:
    """Find heavy hitters: locker and pool combinations with at least ``1 / share_denominator`` of all swaps.

    Counts are partially aggregated in each task and summed by key, so there is no single-task merge
    and ``estimated_swaps`` is exact. The total comes from the files' row counts.
    """
    swaps = tables["swaps"]
    return (
        swaps.groupBy("locker", POOL_KEY)
        .agg(count("*").alias("estimated_swaps"))
        .withColumn("total_swaps", swaps.agg(count("*")).scalar())
        .where(f"estimated_swaps * {share_denominator} >= total_swaps")
    )
