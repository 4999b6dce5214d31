"""Match points to the ranges that contain them without materializing a range join.

Joining a busy pool's swaps to its positions on "tick in range" produces up to swaps * positions rows.
Instead, each row on either side is mapped to a logarithmic number of binary tree nodes, such that a point
and a range share exactly one node if they match and none otherwise. Aggregating per node then
replaces the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.ordered import (
    BY_TICK,
    Order,
    running_sum,
    with_running_aggregates,
    total,
)
from tidebook.session import materialize

# Keys with at most this many rows are sorted once per tree node, without being split into spans.
SPLIT_ABOVE_ROWS = 5000


def _levels(width: str) -> str:
    """Return SQL for the tree levels whose node width, ``2^level``, is at most ``width``."""
    return f"sequence(0, length(bin(greatest({width}, 1))) - 1)"


def get_covering_nodes(start: str, end: str) -> Column:
    """Decompose ``start <= x < end`` into the fewest aligned power-of-two intervals, as ``(level, index)`` nodes.

    At each level, only the first and last nodes inside the range can have a sibling that is not inside it.
    """
    first = f"(shiftright({start} - 1, level) + 1)"
    last = f"(shiftright({end}, level) - 1)"
    return expr(f"""
        array_compact(flatten(transform({_levels(f"{end} - {start}")}, level -> array(
            IF({first} <= {last} AND {first} & 1 = 1, named_struct('level', level, 'index', {first}), NULL),
            IF({first} <= {last} AND {last} & 1 = 0, named_struct('level', level, 'index', {last}), NULL)))))
    """)


def get_containing_nodes(point: str, lowest_start: str, widest: str) -> Column:
    """Return the nodes that contain ``point`` and can appear in a range's decomposition.

    Assumes that no relevant range starts below ``lowest_start`` or is wider than ``widest``.
    """
    return expr(f"""
        filter(
            transform({_levels(widest)}, level -> named_struct('level', level, 'index', shiftright({point}, level))),
            node -> shiftleft(node.index, node.level) >= {lowest_start})
    """)


def compute_running_bound_sums(
    bounds: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    order: Order,
    measures: Sequence[str],
) -> DataFrame:
    """Compute running sums between range bounds and the points at or above them.

    Both inputs have the columns ``by``, ``tick`` and those of ``order``; a bound matches a point
    if the bound's tick is at most the point's. One input provides the ``measures``. Each row of
    the other is returned as several partial rows, whose measures add up to the sums over the
    matching rows that precede it in ``order``. ``is_bound`` indicates which input a row came from.

    Uses a Fenwick tree over the ranks of each key's distinct bounds, so a row is replicated
    about ``log2(bounds of its key) / 2`` times, regardless of range width.
    """
    combined_df = union_all(
        bounds.withColumn("is_bound", lit(True)),
        points.withColumn("is_bound", lit(False)),
    )
    ticks = combined_df.groupBy(*by, "tick").agg(
        expr("max(int(is_bound)) AS _rank"), count("*").alias("_rows")
    )
    tick_ranks = with_running_aggregates(
        ticks,
        by,
        BY_TICK,
        _rank=running_sum("_rank"),
        _size=total("_rank"),
        _rows=total("_rows"),
    )
    ranked_df = materialize(lookup_join(combined_df, tick_ranks, [*by, "tick"]))

    # A point maps to the binary prefixes of its rank that end in a set bit; a bound maps to the prefixes that
    # first exceed rank - 1 at one bit. Node 0 has no bounds and retains the points below every bound.
    node = expr("""
        CASE
            WHEN is_bound AND getbit(_rank - 1, _level) = 0 THEN shiftleft(shiftright(_rank - 1, _level) + 1, _level)
            WHEN NOT is_bound AND getbit(_rank, _level) = 1 THEN shiftleft(shiftright(_rank, _level), _level)
            WHEN _rank = 0 AND _level = 0 THEN 0
        END
    """)
    exploded_df = (
        ranked_df.withColumn("_level", explode(expr(_levels("_size"))))
        .withColumn("_node", node)
        .where("_node <= _size")
        .drop("_rank", "_size", "_level")
    )
    running_sums = {name: running_sum(name) for name in measures}
    is_large_key = col("_rows") > SPLIT_ABOVE_ROWS
    return with_running_aggregates(
        exploded_df, ["_node", *by], order, split_if=is_large_key, **running_sums
    ).drop("_node", "_rows")
