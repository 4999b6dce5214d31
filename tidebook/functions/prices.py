"""Price conversions and token amounts per unit of liquidity in a tick range.

Prices are quoted as token1 per token0: ``1.000001^tick``, or ``(sqrt_ratio / 2^128)^2``. Powers use
``exp`` and ``expm1``, which are numerically stable for extreme ticks and narrow ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expm1

LOG_TICK = math.log1p(1e-6)


def price_at_tick(tick: Column) -> Column:
    return exp(tick * LOG_TICK)


def price_at_sqrt_ratio(sqrt_ratio: Column) -> Column:
    return F.pow(sqrt_ratio.cast("double") / 2.0**128, 2)


def token0_per_liquidity(
    lower: Column, upper: Column, log_step: float = LOG_TICK / 2
) -> Column:
    """Return token0 per unit of liquidity between two ticks. ``log_step`` is the log sqrt price change per tick."""
    return exp(upper * -log_step) * expm1((upper.cast("bigint") - lower) * log_step)


def token1_per_liquidity(
    lower: Column, upper: Column, log_step: float = LOG_TICK / 2
) -> Column:
    """Return token1 per unit of liquidity between two ticks."""
    return exp(lower * log_step) * expm1((upper.cast("bigint") - lower) * log_step)


def is_tick_in_range(tick: Column) -> Column:
    """Check whether ``tick`` is between the row's ``lower_bound`` (inclusive) and ``upper_bound`` (exclusive)."""
    return (col("lower_bound") <= tick) & (tick < col("upper_bound"))
