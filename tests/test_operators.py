"""Compare the generic operators with simple, non-scalable reference implementations."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, inline, last

from tests.support.rows import Row, assert_rows_equal, group, collect_rows
from tidebook.operators.graphs import (
    connected_components,
    page_rank,
    shortest_path_tree,
)
from tidebook.operators.ordered import (
    Order,
    running_sum,
    last_non_null,
    running_min,
    with_running_aggregates,
    total,
)
from tidebook.operators.ranges import (
    get_containing_nodes,
    get_covering_nodes,
    compute_running_bound_sums,
)
from tidebook.session import ScratchSpace, get_shared_folder, write_scratch


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(spark, by, descending):
    rng = Random(2)
    keys = ["hot"] * 8 + ["a", "b", None]
    values = [None, None, *range(-5, 6)]
    input_df = create_df(
        spark,
        (
            Row(
                key=rng.choice(keys),
                at=rng.randrange(-200, 200),
                tie=i,
                value=rng.choice(values),
            )
            for i in range(900)
        ),
    )
    result_df = with_running_aggregates(
        input_df,
        by,
        Order("at", span_bits=3, ties=("tie",), descending=descending),
        so_far=running_sum("value"),
        before=running_sum("value").before(),
        least=running_min("value"),
        last=last_non_null("value"),
        previous=last_non_null("value").before(),
        overall=total("value"),
    )
    window = Window.partitionBy(*by).orderBy(
        *((desc if descending else asc)(column) for column in ("at", "tie"))
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "so_far": F.sum("value").over(window),
        "before": F.sum("value").over(preceding_window),
        "least": F.min("value").over(window),
        "last": last("value", ignorenulls=True).over(window),
        "previous": last("value", ignorenulls=True).over(preceding_window),
        "overall": F.sum("value").over(Window.partitionBy(*by)),
    }
    assert_rows_equal(result_df, input_df.withColumns(expected_columns))


def test_range_and_point_share_one_node_iff_range_contains_point(spark):
    ranges_df = create_df(
        spark,
        (
            Row(start=start, end=end)
            for start in range(-9, 20)
            for end in range(start, 21)
        ),
    )
    points_df = create_df(spark, (Row(point=point) for point in range(-9, 21)))
    joined_df = ranges_df.select("*", inline(get_covering_nodes("start", "end"))).join(
        points_df.select(
            "*", inline(get_containing_nodes("point", lowest_start="-9", widest="29"))
        ),
        ["level", "index"],
    )
    assert_rows_equal(
        joined_df.drop("level", "index"),
        ranges_df.join(points_df, expr("start <= point AND point < end")),
    )


@pytest.mark.parametrize("bounds_carry_values", [True, False])
def test_running_bound_sums_match_brute_force(spark, bounds_carry_values, monkeypatch):
    # With this threshold, only key "a" is split into spans.
    monkeypatch.setattr("tidebook.operators.ranges.SPLIT_ABOVE_ROWS", 200)
    rng = Random(3)
    rows = [
        Row(
            key=rng.choice("aaaabc"),
            tick=rng.randrange(-40, 40) * 30_000,
            at=i,
            is_bound=rng.random() < 0.4,
        )
        for i in range(500)
    ]
    rows += [
        Row(key="only points", tick=0, at=500, is_bound=False),
        Row(key="only bounds", tick=0, at=501, is_bound=True),
    ]
    for row in rows:
        row["value"] = (
            rng.randrange(1, 100) if row.is_bound == bounds_carry_values else None
        )
    input_df = create_df(spark, rows)
    partial_sums_df = compute_running_bound_sums(
        input_df.where("is_bound"),
        input_df.where("NOT is_bound"),
        ["key"],
        Order("at", 5),
        ["value"],
    )

    def matches_join_condition(left: Row, right: Row) -> bool:
        bound, point = (left, right) if left.is_bound else (right, left)
        return left.key == right.key and bound.tick <= point.tick

    sums = Counter()
    for partial_sum in collect_rows(
        partial_sums_df.where(col("is_bound") != bounds_carry_values)
    ):
        sums[partial_sum.at] += partial_sum.value or 0
    assert dict(sums) == {
        row.at: sum(
            other.value
            for other in rows[: row.at]
            if other.value and matches_join_condition(row, other)
        )
        for row in rows
        if row.value is None
    }


def test_connected_components_on_long_chain_star_and_pairs(spark):
    nodes = [f"n{node_id}" for node_id in Random(4).sample(range(10**6), 3004)]
    chain = nodes[:2000]
    star = nodes[2000:3000]
    pairs = [nodes[3000:3002], nodes[3002:]]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        pairs[0][::-1],
    ]
    components = collect_rows(
        connected_components(
            create_df(spark, (Row(source=a, target=b) for a, b in edges))
        )
    )
    actual = [
        sorted(row.node for row in members)
        for members in group(components, "component").values()
    ]
    assert sorted(actual) == sorted(map(sorted, [chain, star, *pairs]))


def test_shortest_paths_minimize_hops_and_break_ties_by_weight_then_lowest_node(spark):
    undirected_edges = [
        ("r", "a", 1),
        ("r", "b", 1),
        ("a", "b", 99),
        ("a", "c", 2),
        ("b", "c", 3),
        ("a", "d", 4),
        ("b", "d", 4),
    ]
    undirected_edges += [
        ("d", "d1", 1),
        *((f"d{step}", f"d{step + 1}", 1) for step in range(1, 12)),
        ("x", "y", 1),
    ]
    edges = [
        Row(source=a, target=b, weight=w, length=w)
        for x, y, w in undirected_edges
        for a, b in ((x, y), (y, x))
    ]
    tree = {
        row.node: (row.hops, row.via, row.distance)
        for row in shortest_path_tree(create_df(spark, edges), "r").collect()
    }
    assert [tree[node] for node in "rbcd"] == [
        (0, None, 0),
        (1, "r", 1),
        (2, "b", 4),
        (2, "a", 5),
    ]
    assert tree["d12"] == (14, "d11", 17)
    assert "x" not in tree


def test_page_rank_converges_on_long_cycle_with_tail_and_dangling_nodes(spark):
    num_nodes = 40
    edges = [
        Row(source=node, target=node + 1, share=1.0) for node in range(num_nodes - 3)
    ]
    edges += [
        Row(source=num_nodes - 3, target=5, share=0.9),
        Row(source=num_nodes - 3, target=num_nodes - 2, share=0.1),
    ]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    transition_matrix[:, num_nodes - 2 :] = 1 / num_nodes
    for edge in edges:
        transition_matrix[edge.target, edge.source] = edge.share
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    scores_df = page_rank(
        create_df(spark, (Row(node=node) for node in range(num_nodes))),
        create_df(spark, edges),
        damping=0.85,
    )
    assert_rows_equal(
        scores_df,
        [Row(node=node, score=float(score)) for node, score in enumerate(expected)],
    )


def test_scratch_space_deletes_only_obsolete_tables(spark):
    def list_iteration_dirs() -> set[Path]:
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).glob("iteration-*")
        )

    input_df = write_scratch(spark.range(3))
    initial_dirs = list_iteration_dirs()
    current_df = input_df
    with ScratchSpace() as scratch:
        scratch.write(input_df)
        for _ in range(3):
            current_df = scratch.advance(
                current_df, current_df.selectExpr("id + 1 AS id")
            )
            assert len(list_iteration_dirs() - initial_dirs) == 2
        scratch.keep(current_df)
    assert len(list_iteration_dirs() - initial_dirs) == 1 and sorted(
        input_df.union(current_df).collect()
    ) == [(i,) for i in range(6)]
