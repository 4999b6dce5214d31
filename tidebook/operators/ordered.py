"""Skew-resistant running aggregates that avoid sorting all rows of a key in one task.

A plain window puts all rows of a key in one task, and one pool can hold a third of all swaps.
:func:`with_running_aggregates` splits the sort order into fixed-size spans instead:

1. each (key, span) is reduced to one summary row by an aggregation with map-side combine;
2. a window over those summaries computes each span's carry-in from the preceding spans;
3. the carry-in is prepended to the span as a seed row, and a window runs within the span.

Running sums, lag and lead, and as-of joins (a union followed by :func:`last_non_null`) are
all built on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from tidebook.operators.joins import union_all


@dataclass(frozen=True)
class Order:
    """A sort order: by the non-null integer column ``leading``, then by the tie-breaker columns ``ties``.

    A span covers ``2^span_bits`` consecutive values of the leading column. A task sorts either one
    span of a key or that key's summary rows, one per span.
    """

    leading: str
    span_bits: int
    ties: tuple[str, ...] = ()
    descending: bool = False

    def then(self, *tie_breakers: str) -> Order:
        return replace(self, ties=(*self.ties, *tie_breakers))

    def reversed(self) -> Order:
        return replace(self, descending=not self.descending)

    def sort_keys(self, *columns: str) -> list[Column]:
        return [
            (desc_nulls_first if self.descending else asc_nulls_first)(name)
            for name in columns
        ]


# 4,096 blocks per span. Block numbers are below 2^31, so a key has at most 2^19 spans.
BY_BLOCK = Order("block_number", 12)
BY_EVENT = Order("event_id", 32 + BY_BLOCK.span_bits)
# Unix seconds: about eight minutes per span, or 62,000 spans per year.
BY_SECOND = Order("second", 9)
# For rows that are unique per tick. Ticks have 32 bits, so a key has at most 2^16 spans.
BY_TICK = Order("tick", 16)
BY_SEQ = Order("seq", 16)


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate computed by :func:`with_running_aggregates`.

    Create one with :func:`running_sum`, :func:`running_min`, :func:`last_non_null` or :func:`total`.
    """

    kind: Literal["sum", "min", "latest", "total"]
    value: Column
    includes_row: bool = True

    def before(self) -> WindowMeasure:
        """Return the same measure over the preceding rows only, excluding the current row."""
        return replace(self, includes_row=False)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum through the current row; null until the first non-null value."""
    return WindowMeasure("sum", _to_column(value))


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the minimum through the current row."""
    return WindowMeasure("min", _to_column(value))


def last_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value through the current row (forward fill)."""
    return WindowMeasure("latest", _to_column(value))


def total(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of an integer column over all rows of the key."""
    return WindowMeasure("total", coalesce(value, lit(0)))


def _aggregate_span(measure: WindowMeasure, name: str, order: Order) -> Column:
    if measure.kind == "latest":
        sort_key = (
            struct(order.leading, *order.ties) if order.ties else col(order.leading)
        )
        last_by = min_by if order.descending else max_by
        return last_by(name, when(isnotnull(name), sort_key))
    return F.min(name) if measure.kind == "min" else F.sum(name)


def _accumulate_over_window(
    measure: WindowMeasure, name: str, window: WindowSpec
) -> Column:
    if measure.kind == "total":
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    frame = window.rowsBetween(
        Window.unboundedPreceding, 0 if measure.includes_row else -1
    )
    if measure.kind == "sum":
        return F.sum(name).over(frame)
    if measure.kind == "min":
        return F.min(name).over(frame)
    return last(name, ignorenulls=True).over(frame)


def _compute_span_carry(
    measure: WindowMeasure, name: str, summary_window: WindowSpec
) -> Column:
    """Return a span's carry-in from the key's other spans, or null if there is none."""
    carry = _accumulate_over_window(measure.before(), name, summary_window)
    return (
        when(carry != col(name), carry - col(name))
        if measure.kind == "total"
        else carry
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    *,
    split_if: Column | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by the key columns ``by`` and sorted by ``order``.

    ``rows`` is read twice, so materialize it first if it is expensive to compute. Callers that
    know the row count per key can pass ``split_if`` to split only large keys into spans. The
    condition must be the same for all rows of a key.
    """
    span_id = shiftright(order.leading, order.span_bits)
    rows = rows.withColumns(
        {
            "_span": (
                span_id if split_if is None else when(split_if, span_id).otherwise(0)
            ),
            **{name: measure.value for name, measure in measures.items()},
        }
    )

    summary_window = Window.partitionBy(*by).orderBy(*order.sort_keys("_span"))
    seed_rows = (
        rows.groupBy("_span", *by)
        .agg(
            *(
                _aggregate_span(measure, name, order).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            "_span",
            *by,
            *(
                _compute_span_carry(measure, name, summary_window).alias(name)
                for name, measure in measures.items()
            ),
        )
        .dropna(how="all", subset=list(measures))
    )

    # Seed rows have null sort keys, so they sort first and are easy to filter out afterwards.
    span_window = Window.partitionBy("_span", *by).orderBy(
        *order.sort_keys(order.leading, *order.ties)
    )
    return (
        union_all(rows, seed_rows)
        .withColumns(
            {
                name: _accumulate_over_window(measure, name, span_window)
                for name, measure in measures.items()
            }
        )
        .where(isnotnull(order.leading))
        .drop("_span")
    )
