"""Graph analytics over tokens connected by swaps and wallets connected by transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from tidebook.analytics.market import priced_swaps
from tidebook.config import ZERO_ADDRESS
from tidebook.functions.amounts import coalesce_zero
from tidebook.operators.graphs import (
    connected_components,
    page_rank,
    shortest_path_tree,
)
from tidebook.operators.joins import lookup_join, union_all
from tidebook.session import materialize
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import Tables, enrich_pool_aggregates

DAMPING = 0.85


def token_prices_in_native(tables: Tables) -> DataFrame:
    """Price every token that trades directly or indirectly against the native token.

    Prices follow the path with the fewest hops, preferring the most traded pairs, and use each pair's
    latest tick. One unit of a token is worth ``1.000001^price_tick`` native units.
    """
    pool_stats = (
        priced_swaps(tables)
        .groupBy(POOL_KEY)
        .agg(
            count("*").alias("swaps"),
            F.max("event_id").alias("event_id"),
            max_by("tick_after", "event_id").alias("tick"),
        )
    )
    edges = (
        enrich_pool_aggregates(pool_stats, tables, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("swaps").alias("weight"),
            max_by("tick", "event_id").cast("bigint").alias("tick"),
        )
        .selectExpr(
            "stack(2, token1, token0, tick, token0, token1, -tick) AS (source, target, length)",
            "weight",
        )
    )
    return shortest_path_tree(edges, ZERO_ADDRESS).selectExpr(
        "node AS token", "hops", "via", "distance AS price_tick"
    )


def wallet_clusters(tables: Tables) -> DataFrame:
    """Cluster wallets by connected component of the position transfer graph, using the lowest address as the cluster ID."""
    transfers = tables["position_transfers"].selectExpr(
        "from_address AS source", "to_address AS target"
    )
    wallets = transfers.selectExpr("explode(array(source, target)) AS node").where(
        col("node") != ZERO_ADDRESS
    )
    edges = transfers.where(f"'{ZERO_ADDRESS}' NOT IN (source, target)")
    wallet_components = materialize(
        wallets.distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS wallet", "coalesce(component, node) AS component")
    )
    clusters = wallet_components.groupBy("component").agg(
        F.min("wallet").alias("cluster"), count("*").alias("cluster_size")
    )
    return lookup_join(wallet_components, clusters, ["component"]).drop("component")


def token_centrality(tables: Tables) -> DataFrame:
    """Compute each token's PageRank, treating every swap as an edge from its input token to its output token."""
    counts_by_direction = (
        tables["swaps"]
        .where("delta0 != 0")
        .groupBy(POOL_KEY, expr("delta0 > 0 AS sells0"))
        .count()
    )
    edge_counts = materialize(
        enrich_pool_aggregates(counts_by_direction, tables, *PAIR_KEY)
        .groupBy(
            expr("IF(sells0, token0, token1) AS source"),
            expr("IF(sells0, token1, token0) AS target"),
        )
        .agg(F.sum("count").alias("swaps"))
    )
    tokens = (
        union_all(
            tables["pool_keys"].selectExpr("explode(array(token0, token1)) AS node"),
            edge_counts.selectExpr(
                "stack(2, source, swaps, 0L, target, 0L, swaps) AS (node, out_swaps, in_swaps)"
            ),
        )
        .groupBy("node")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("out_swaps", "in_swaps")
            )
        )
    )
    edges = lookup_join(
        edge_counts, tokens.withColumnRenamed("node", "source"), ["source"]
    ).withColumn("share", col("swaps") / col("out_swaps"))
    return tokens.join(page_rank(tokens, edges, DAMPING), "node").withColumnRenamed(
        "node", "token"
    )
