"""Exact arithmetic on ``decimal(38,0)`` token amounts.

Spark loses precision in ways that are unsafe for money: unary minus and ``abs`` round to 34 digits,
and decimal division rounds to six decimal places. Multiplying an amount by a fee can also
overflow 38 digits. These functions avoid all three problems using only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from tidebook.sources.schemas import AMOUNT_TYPE

# Fixed-point denominator for pool fees.
FEE_SCALE = 2**64


def decimal_lit(value: int) -> Column:
    """Create a decimal literal from an integer of up to 38 digits."""
    return expr(f"{value}BD")


def negate(amount: Column) -> Column:
    return 0 - amount


def abs_amount(amount: Column) -> Column:
    return when(amount < 0, negate(amount)).otherwise(amount)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, e.g. for a sum over no rows."""
    return coalesce(value, lit(0))


def split_high_low(amount: Column, unit: Column) -> tuple[Column, Column]:
    """Return ``(high, low)`` where ``amount = high * unit + low`` and ``|low|`` is at most about ``unit / 2``."""
    high = (amount / unit).cast(AMOUNT_TYPE)
    return high, amount - high * unit


def floor_div(amount: Column, divisor: Column) -> Column:
    """Return ``floor(amount / divisor)`` for a positive divisor and a quotient of up to 32 digits."""
    rounded_quotient, remainder = split_high_low(amount, divisor)
    return rounded_quotient - (remainder < 0).cast("int")


def ceil_div(amount: Column, divisor: Column) -> Column:
    """Return ``ceil(amount / divisor)`` for a positive divisor and a quotient of up to 32 digits."""
    rounded_quotient, remainder = split_high_low(amount, divisor)
    return rounded_quotient + (remainder > 0).cast("int")


def compute_fee(amount: Column, fee: Column) -> Column:
    """Compute the pool fee on a swap's input amount: ``floor(amount * fee / 2^64)``.

    Only the low part of the amount needs rounding. A fee above 50% is expressed as one minus its
    complement, which keeps the low part's product below 2^126 and therefore within 38 digits.
    """
    scale = decimal_lit(FEE_SCALE)
    is_above_half = fee > decimal_lit(FEE_SCALE // 2)
    rate = when(is_above_half, fee - scale).otherwise(fee)
    high, low = split_high_low(amount, scale)
    return (
        when(is_above_half, amount).otherwise(0)
        + high * rate
        + floor_div(low * rate, scale)
    )


def compute_fee_from_net(net_amount: Column, fee: Column) -> Column:
    """Compute the deducted fee from ``net_amount``: ``ceil(net * 2^64 / (2^64 - fee)) - net``."""
    multiplier, residual_fee = compute_fee_parts_from_net(net_amount, fee)
    return multiplier * fee + residual_fee


def compute_fee_parts_from_net(
    net_amount: Column, fee: Column
) -> tuple[Column, Column]:
    """Return the deducted fee as ``(multiplier, residual_fee)``, even if the total exceeds 38 digits.

    :func:`compute_fee_from_net` equals ``multiplier * fee + residual_fee``.
    """
    net_rate = decimal_lit(FEE_SCALE) - fee
    remainder = net_amount % net_rate
    return ((net_amount - remainder) / net_rate).cast(AMOUNT_TYPE), ceil_div(
        remainder * fee, net_rate
    )
