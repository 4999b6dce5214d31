"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

1. Identical sets are deduplicated, and sets with too little overlap with the corpus are pruned (``shingle_sets``).
2. Similar sets must overlap in their rarest shingles (prefix filtering). A *heavy* (large) set is added to the
   inverted list of each prefix shingle. A *light* (small) set has few enough to enumerate their pairs, whose lists
   are far more selective. The size boundary between the two is chosen to minimize the estimated cost.
3. Lists with the same leader set are scanned as one group, so near-duplicates are compared once rather than once
   per shingle. Large groups are split into blocks, and each pair of blocks forms a *tile* scanned by one task.
4. Each tile emits one row per linked set, never the pairs. Connected components then merges results across tiles.

Counting the links in a group of n distinct near-duplicates takes n^2 comparisons. These run as matrix
products over tiles of bounded size, distributed across all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    isnull,
    least,
    lit,
    struct,
)

from tidebook.llm import arrays
from tidebook.llm.columns import sha256_digest, coalesce_empty
from tidebook.llm.shingle_sets import fingerprint_shingle_set, find_candidate_sets
from tidebook.operators.graphs import connected_components
from tidebook.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    unique_column_name,
)
from tidebook.session import ScratchSpace, write_scratch

# Shuffling one inverted list entry costs about as much as scanning this many entries.
_ENTRY_COST = 8
# Sets of this size have tens of thousands of subsets, so no higher boundary is considered.
_MAX_BOUNDARY = 1024
_BLOCK_SHINGLES = 2**19
_MATRIX_CELLS = 2**22


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    boundary: int | None = None,
    block_sets: int = 512,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null and blank texts have no shingles and are never linked.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the connected
    component, or null if all its IDs are null), ``n_links`` (the number of other rows it links to, including
    duplicates), ``row_key`` (a digest of its ID and text) and ``is_first`` (true for the component's row with the
    minimum ID). Ties are broken by ``row_key``, so only identical rows in a component can share ``is_first``.

    ``boundary`` (the minimum size of a heavy set) and ``block_sets`` affect performance but never the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    key_columns = _row_key().alias("row_key"), fingerprint_shingle_set(
        "text", shingle_words
    ).alias("set")
    members = write_scratch(
        documents.select("doc_id", *key_columns).select("doc_id", "row_key", "set.*")
    )
    copies = count("*").alias("copies")
    first_row = F.min(
        struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")
    ).alias("first")
    with ScratchSpace() as scratch:
        sets = scratch.write(
            members.where("size > 0").groupBy("set_id", "size").agg(copies, first_row)
        )
        candidates = find_candidate_sets(
            documents.select("text"), sets, shingle_words, min_percent, scratch
        )
        boundary = boundary or choose_size_boundary(candidates, min_percent)
        tiles = build_candidate_tiles(
            candidates, boundary, block_sets, min_percent, scratch
        )
        clusters = _assign_components(
            sets, scratch.write(_scan_tiles(tiles, min_percent))
        )
    return lookup_join(members, clusters, ["set_id"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "row_key",
        expr("coalesce(first.row_key = row_key, true) AS is_first"),
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the first row of each cluster from :func:`cluster_near_duplicates`, deduplicating identical rows."""
    key = unique_column_name(documents, "_row_key")
    rank_col = unique_column_name(documents, "_place")
    clusters = cluster_near_duplicates(documents, **options)
    row_counts = clusters.groupBy(col("row_key").alias(key), "is_first").count()
    duplicates = write_scratch(row_counts.where("NOT is_first OR count > 1"))
    keyed = documents.withColumn(key, _row_key())
    deduplicated = size_aware_lookup_join(
        keyed, duplicates.select(key), [key], "left_anti"
    )
    if not (repeated_keys := duplicates.where("is_first").select(key)).isEmpty():
        # Spark also applies the window limit before the shuffle, so a heavily duplicated row does not cause skew.
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
        exact_duplicates = size_aware_lookup_join(
            keyed, repeated_keys, [key], "left_semi"
        ).withColumn(rank_col, row_number)
        deduplicated = deduplicated.unionByName(
            exact_duplicates.where(col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(key)


def choose_size_boundary(candidates: DataFrame, min_percent: int) -> int:
    """Return the size boundary that minimizes the cost of enumerating light sets' subsets and scanning heavy sets' lists."""
    costs = candidates.groupBy(least("size", lit(_MAX_BOUNDARY))).agg(
        expr(f"sum({_ENTRY_COST}D * prefix * (prefix + 1) / 2)"),
        expr(f"sum({_ENTRY_COST}D * prefix + list_entries)"),
    )
    light_costs, heavy_costs = np.zeros((2, _MAX_BOUNDARY + 1))
    for size, light_cost, heavy_cost in costs.collect():
        light_costs[size], heavy_costs[size] = light_cost, heavy_cost

    def estimate_cost(boundary: int) -> float:
        return (
            light_costs[:boundary].sum()
            + heavy_costs[-(-boundary * min_percent // 100) :].sum()
        )

    return min(range(1, _MAX_BOUNDARY + 1), key=estimate_cost)


def _row_key() -> Column:
    return sha256_digest(
        concat(
            coalesce_empty(col("doc_id").cast("string")),
            lit(":"),
            coalesce_empty("text"),
        )
    )


def _build_inverted_lists(
    candidates: DataFrame, boundary: int, min_percent: int
) -> DataFrame:
    """Return each set's inverted list entries, keyed by ``signature``. Any two similar sets share at least one list."""
    subsets = """
        flatten(transform(slice(shingles, 1, prefix), (rarer, place) ->
            transform(slice(shingles, place + 2, prefix - place), other -> xxhash64(rarer, other))))"""
    # Also index a light set by single shingles if it could match a heavy set, or if one shared shingle is enough.
    by_shingle = (
        f"100 * size >= {min_percent * boundary} OR size * {min_percent} <= 100"
    )
    signatures = f"concat(if(size < {boundary}, {subsets}, array()), slice(shingles, 1, if({by_shingle}, prefix, 0)))"
    return candidates.selectExpr(
        "set_id",
        "size",
        "size(shingles) AS volume",
        # Prefer the set with the longest prefix as leader, since it appears in most of its near-duplicates' lists.
        "shiftleft(bigint(least(prefix, 32767)), 48) | shiftrightunsigned(set_id, 16) AS standing",
        f"explode({signatures}) AS signature",
    )


def build_candidate_tiles(
    candidates: DataFrame,
    boundary: int,
    block_sets: int,
    min_percent: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per set and tile. A tile is keyed by its group's ``leader`` and its ``low`` and ``high`` blocks."""
    entries = _build_inverted_lists(candidates, boundary, min_percent)
    list_stats = entries.groupBy("signature").agg(
        F.max("standing").alias("leader"), count("*").alias("length")
    )
    entries_with_leader = lookup_join(
        entries, list_stats.where("length > 1"), ["signature"]
    )
    members = scratch.write(
        entries_with_leader.select("set_id", "size", "volume", "leader").distinct()
    )
    n_blocks = expr(
        f"int(ceil(greatest(count(*) / {block_sets}, sum(volume) / {_BLOCK_SHINGLES}))) AS blocks"
    )
    # Prune a set from a group if its shared shingles cannot meet the threshold even against the group's smallest set.
    groups = (
        lookup_join(
            members,
            members.groupBy("leader").agg(n_blocks, F.min("size").alias("least_size")),
            ["leader"],
        )
        .where(f"{100 + min_percent}L * volume >= {min_percent} * (size + least_size)")
        .groupBy("set_id")
        .agg(collect_list(struct("leader", "blocks")).alias("groups"))
    )
    return (
        candidates.join(groups, "set_id")
        .selectExpr("*", "inline(groups)")
        .selectExpr(
            "*",
            "pmod(hash(set_id), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *(
                "leader",
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                "block",
            ),
            *(
                "set_id",
                "size",
                "copies",
                "shingles",
                "filter(groups.leader, each -> each < leader) AS lower_leaders",
            ),
        )
    )


def _scan_tiles(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Return each linked set with its matching row count (``partner_rows``) and its per-tile component ``roots``."""

    def scan_tile(tile: pa.Table) -> pa.Table:
        ids, sizes, copies, blocks = (
            tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
        )
        overlaps = _compute_overlap_matrix(tile["shingles"])
        adjacency = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
        # Count each pair once: in the tile for its two blocks, within the shared group with the lowest leader.
        sides = ids if tile["low"][0] == tile["high"][0] else blocks
        adjacency &= (sides[:, None] != sides) & (
            _compute_overlap_matrix(tile["lower_leaders"]) == 0
        )
        has_match = adjacency.any(axis=1)
        return pa.table(
            {
                "set_id": ids[has_match],
                "root": _find_component_roots(adjacency, ids)[has_match],
                "rows": adjacency[has_match] @ copies,
            }
        )

    scanned = tiles.groupBy("leader", "low", "high").applyInArrow(
        scan_tile, "set_id long, root long, rows long"
    )
    aggregations = collect_set("root").alias("roots"), F.sum("rows").alias(
        "partner_rows"
    )
    return scanned.groupBy("set_id").agg(*aggregations)


def _compute_overlap_matrix(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using inverted lists as incidence matrix columns."""
    values, offsets = arrays.unpack_lists(sets)
    order = np.argsort(values)
    lengths = np.diff(arrays.run_offsets(values[order]))
    set_indices = arrays.offsets_to_row_indices(offsets)[order][
        np.repeat(lengths > 1, lengths)
    ]
    list_offsets = arrays.lengths_to_offsets(lengths[lengths > 1])

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    lists_per_batch = _MATRIX_CELLS // len(sets)
    for start in range(0, len(list_offsets) - 1, lists_per_batch):
        bounds = list_offsets[start : start + lists_per_batch + 1]
        incidence = np.zeros((len(sets), len(bounds) - 1), np.float32)
        incidence[
            set_indices[bounds[0] : bounds[-1]], arrays.offsets_to_row_indices(bounds)
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each set's connected component within a tile, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set with the ``first`` row of its component and its per-row link count, ``n_links``."""
    # Components are already resolved within each tile. Only sets with multiple roots add edges between them.
    edges = links.selectExpr("array_min(roots) AS source", "explode(roots) AS target")
    set_roots = links.selectExpr("set_id", "partner_rows", "array_min(roots) AS node")
    labelled = write_scratch(
        sets.join(
            lookup_join(set_roots, connected_components(edges), ["node"], "left"),
            "set_id",
            "left",
        ).selectExpr(
            "set_id",
            "first",
            "coalesce(component, node, set_id) AS component",
            "copies - 1 + coalesce(partner_rows, 0) AS n_links",
        )
    )
    first_rows = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(labelled.drop("first"), first_rows, ["component"]).drop(
        "component"
    )
