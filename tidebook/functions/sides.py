"""Helpers for selecting a swap's input or output side and unpivoting token0/token1 column pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline

SIDES = (0, 1)


def input_side() -> Column:
    """Return the swap's input side (0 or 1). A zero ``delta0`` is treated as a token0 input."""
    return expr("IF(delta0 >= 0, 0, 1)")


def input_side_value(prefix: str) -> Column:
    """Select ``<prefix>0`` or ``<prefix>1``, whichever corresponds to the swap's input token."""
    return expr(f"IF(delta0 >= 0, {prefix}0, {prefix}1)")


def output_side_value(prefix: str) -> Column:
    """Select ``<prefix>0`` or ``<prefix>1``, whichever corresponds to the swap's output token."""
    return expr(f"IF(delta0 >= 0, {prefix}1, {prefix}0)")


def explode_sides(*prefixes: str) -> Column:
    """Unpivot each ``<prefix>0``/``<prefix>1`` pair into a ``<prefix>`` column with one row per side, side 0 first."""
    side_fields = (
        ", ".join(f"{prefix}{side} AS {prefix}" for prefix in prefixes)
        for side in SIDES
    )
    return inline(array(*(expr(f"struct({fields})") for fields in side_fields)))
