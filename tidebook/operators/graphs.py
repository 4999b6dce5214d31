"""Iterative graph algorithms over edge tables with the columns ``source`` and ``target``.

Each pass uses only joins and aggregations with map-side combine, so a high-degree node's edges never land in
a single task. Each pass is checkpointed to shared storage, and only a few sums are collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.stars import flatten_to_stars
from tidebook.session import ScratchSpace, new_scratch_path, write_scratch

_STEPS_PER_PASS = 12
# Extrapolation almost always converges well within this limit; the fallback, plain iteration, always converges.
_EXTRAPOLATED_PASSES = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each pass merges every node
    into its neighbour with the smallest hash, which removes a constant fraction of the nodes, so
    even a long chain takes a logarithmic number of passes. Isolated nodes are excluded.
    """
    mappings: list[DataFrame] = []
    edges = edges.select("source", "target")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in edges.dtypes)
    components = edges.selectExpr("source AS node", "target AS component").limit(0)
    star_edges = edges
    with ScratchSpace() as scratch:
        for seed in count():
            rank_exprs = [
                f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank"
                for endpoint in ("source", "target")
            ]
            ranked_edges = (
                edges.where("source != target").distinct().selectExpr("*", *rank_exprs)
            )
            edges = star_edges = scratch.advance(
                star_edges, ranked_edges.mapInArrow(flatten_to_stars, schema)
            )
            if edges.isEmpty():
                break
            # A star's centre has a self-loop, so every node is the source of an edge to its lowest-hash neighbour.
            min_neighbour = expr(
                f"min_by(target, xxhash64({seed}, target)) AS component"
            )
            mappings.append(
                write_scratch(
                    edges.groupBy(col("source").alias("node")).agg(min_neighbour)
                )
            )
            for endpoint in ("source", "target"):
                edges = lookup_join(
                    edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
                )
                edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(
            mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def shortest_path_tree(edges: DataFrame, root: str) -> DataFrame:
    """Run a breadth-first search from ``root``. Every edge must be given in both directions.

    Returns each reachable ``node`` with its ``hops``, its parent (``via``), and its ``distance``:
    the sum of edge ``length`` along the path. If a node has several candidate parents, the one
    with the highest edge ``weight`` is chosen, with ties broken by the lowest node ID.

    Each hop costs one join and one aggregation. Edges into visited nodes are pruned whenever the visited
    count doubles. All layers are written under one directory, which is read back in a single scan.
    """
    spark = edges.sparkSession
    scratch = ScratchSpace()
    edges = scratch.write(edges)
    layers_path = new_scratch_path(spark, "layers")
    root_df = spark.range(1, numPartitions=1).select(lit(root).alias("node"))
    layer = root_df.selectExpr(
        "node", "0 AS hops", "string(NULL) AS via", "0L AS distance"
    )
    reader = spark.read.schema(layer.schema).option("recursiveFileLookup", True)
    visited_count, visited_at_last_prune = 0, 1
    for hops in count():
        write_metrics = Observation()
        layer.observe(write_metrics, F.count("*").alias("nodes")).write.parquet(
            f"{layers_path}/{hops}"
        )
        if not write_metrics.get["nodes"]:
            scratch.discard(edges)
            return reader.parquet(layers_path)
        visited_count += write_metrics.get["nodes"]
        if visited_count >= 2 * visited_at_last_prune:
            visited = reader.parquet(layers_path).selectExpr("node AS target")
            edges = scratch.advance(
                edges, lookup_join(edges, visited, ["target"], "left_anti")
            )
            visited_at_last_prune = visited_count

        frontier = reader.parquet(f"{layers_path}/{hops}").selectExpr(
            "node AS source", "distance"
        )
        candidates = lookup_join(edges, frontier, ["source"]).selectExpr(
            "target AS node",
            f"{hops + 1} AS hops",
            "source AS via",
            "distance + length AS distance",
            "weight",
        )
        # In an undirected graph, any visited neighbour is in the last two layers, and min() prefers its lower hop count.
        recent_layers = reader.parquet(
            *{f"{layers_path}/{hops}", f"{layers_path}/{max(hops - 1, 0)}"}
        )
        layer = (
            union_all(candidates, recent_layers)
            .groupBy("node")
            .agg(expr("min(struct(hops, -weight, via, distance)) AS best"))
            .where(col("best.hops") > hops)
            .select("node", "best.hops", "best.via", "best.distance")
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. An edge's ``share`` is its fraction of its source's outgoing weight.

    The scores are proportional to the solution of ``x = 1 + damping * M x``, which also accounts
    for dangling nodes. Each node holds an estimate and a residual, and each step propagates the
    residuals along the edges. After each pass of several steps, that pass's estimates are combined
    to minimise the residual (reduced rank extrapolation), which needs about a third as many
    steps as plain iteration. The residual norm bounds each score's relative error.
    """
    # Numeric node IDs keep rows small across the dozens of shuffles.
    node_ids = write_scratch(
        nodes.select("node", monotonically_increasing_id().alias("number"))
    )
    for endpoint in ("source", "target"):
        edges = (
            lookup_join(edges, node_ids.withColumnRenamed("node", endpoint), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    # Self-loops carry each node's earlier residuals forward, so a step references the state only once.
    transitions = write_scratch(
        union_all(
            edges.selectExpr(
                "source", "target", f"{damping}D * share AS sends", "0D AS keeps"
            ),
            node_ids.selectExpr(
                "number AS source", "number AS target", "0D AS sends", "1D AS keeps"
            ),
        )
    )
    state = node_ids.selectExpr("number AS source", "0D AS estimate", "1D AS residual0")
    residual_columns = [f"residual{step}" for step in range(_STEPS_PER_PASS + 1)]

    scratch, checkpoint = ScratchSpace(), state
    for pass_number in count():
        for step in range(_STEPS_PER_PASS):
            carried_columns = ["estimate", *residual_columns[: step + 1]]
            state = (
                lookup_join(state, transitions, ["source"])
                .groupBy(col("target").alias("source"))
                .agg(
                    *(
                        expr(f"sum(keeps * {name}) AS {name}")
                        for name in carried_columns
                    ),
                    expr(
                        f"sum(sends * {residual_columns[step]}) AS {residual_columns[step + 1]}"
                    ),
                )
            )
        state = checkpoint = scratch.advance(checkpoint, state)
        gram = _compute_gram_matrix(state, residual_columns)
        weights = (
            _solve_min_residual_weights(gram)
            if pass_number < _EXTRAPOLATED_PASSES
            else np.eye(len(residual_columns))[-1]
        )
        # Estimate j is the initial estimate plus the residuals before j, so a residual's coefficient sums all later weights.
        state = state.selectExpr(
            "source",
            f"estimate + {_weighted_sum_sql(residual_columns, 1 - np.cumsum(weights))} AS estimate",
            f"{_weighted_sum_sql(residual_columns, weights)} AS residual0",
        )
        rounding_error = np.finfo(float).eps * (
            np.abs(weights) @ np.abs(gram) @ np.abs(weights)
        )
        if weights @ gram @ weights + rounding_error <= tolerance**2:
            break
    estimate_sum = state.agg(F.sum("estimate")).scalar()
    scores = state.select(
        col("source").alias("number"), (col("estimate") / estimate_sum).alias("score")
    )
    return node_ids.join(scores, "number").drop("number")


def _compute_gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    dot_products = df.selectExpr(
        *(f"coalesce(sum({columns[i]} * {columns[j]}), 0)" for i, j in index_pairs)
    ).first()
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, dot_products):
        gram[i, j] = gram[j, i] = value
    return gram


def _solve_min_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to one, of the minimum-norm combination of vectors with this Gram matrix."""
    ridge = 1e-14 * np.diag(gram) + np.finfo(float).tiny ** 0.5
    weights = np.linalg.solve(gram + np.diag(ridge), np.ones(len(gram)))
    return weights / weights.sum()


def _weighted_sum_sql(columns: list[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{column} * {float(weight)!r}D" for column, weight in zip(columns, weights)
    )
