"""Build and verify a dataset's Merkle manifest: one root hash covering all rows, and an inclusion proof for each.

Each source has a tree over the leaf hashes of its rows, ordered by id. The roots of those trees (*subroots*),
ordered by source, are the leaves of a top-level tree that produces the dataset *root*.

Trees are split into *tiles* a few levels deep, and a task processes one tile at a time, regardless of the size or
number of sources. The tile roots of one tier are the input nodes of the next. A top-down pass then gives each tile
its path to the dataset root. The manifest is the lowest tier, so each of its rows can prove and verify its leaves
independently. Text is hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tidebook.llm.midstates import (
    DIGEST_CHARS,
    ParentNode,
    ProofStep,
    Subtree,
    fold,
    siblings,
)
from tidebook.operators.joins import lookup_join, union_all
from tidebook.session import ScratchSpace, write_scratch

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_TILE_KEY = ["tree", "tile"]
_PATH_SCHEMA = "array<struct<children: binary, slot: int>>"
_VERIFICATION_SCHEMA = "doc_id long, leaf string, subroot string, root string, slots array<int>, proof string, folded_root string"
# Rows verified against one tile per batch. A tile only gets more rows than it has leaves when ids are duplicated.
_ROWS_PER_BATCH = 8192
# Tiles are wide rows, so keep row groups small to avoid readers holding thousands of them in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 8,
}


def hash_leaf(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of a row, encoding each value as ``<byte length>:<text>``, or ``-`` if it is null."""
    values = (col(name).cast("string") for name in columns)
    fields = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*fields), 256)


def write_manifest(
    documents: DataFrame,
    output_dir: str,
    columns: Sequence[str] = LEAF_COLUMNS,
    *,
    fan_out: int = 16,
    tile_levels: int = 3,
) -> DataFrame:
    """Write the manifest of documents with ``doc_id``, ``source`` and ``columns`` to a new directory and return it.

    Every manifest row includes the ``root``. Each parent is the SHA-256 of the hex digests of ``fan_out`` consecutive
    nodes (possibly fewer at the end of a level), until one node remains. ``tile_levels`` only affects partitioning.

    Null sources and ids sort first. Rows with the same id are ordered by leaf hash, and each duplicate row gets its
    own leaf. Empty input produces an empty manifest.
    """
    if fan_out < 2 or tile_levels < 1:
        raise ValueError(
            "a tree needs a fan-out of two or more, and a tile at least one level"
        )
    with ScratchSpace() as scratch:
        builder = _MerkleForestBuilder(scratch, fan_out, tile_levels)
        leaves = documents.select(
            struct("source").alias("tree"),
            _doc_id_key().alias("key"),
            hash_leaf(columns).alias("node"),
        )
        source_tiers = builder.grow(leaves)
        subroots = _get_tree_roots(source_tiers).selectExpr(
            "0 AS tree", "tree AS key", "top AS node"
        )
        dataset_tiers = builder.grow(subroots)

        empty_path = f"CAST(array() AS {_PATH_SCHEMA}) AS path"
        dataset_tiles = builder.descend(
            dataset_tiers,
            _get_tree_roots(dataset_tiers).selectExpr(
                "tree", "top AS root", empty_path
            ),
        )
        source_paths = _build_merkle_paths(dataset_tiles, "root").selectExpr(
            "key AS tree", "node AS subroot", "root", "path"
        )
        manifest = builder.descend(source_tiers, source_paths).drop("top", "is_last")
        manifest.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(output_dir)
    return documents.sparkSession.read.schema(manifest.schema).parquet(output_dir)


def verify_documents(
    documents: DataFrame, manifest: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Verify each row by recomputing the root from its leaf hash and the manifest's Merkle path for its id.

    Returns ``doc_id``; the recorded ``leaf``, ``subroot`` and ``root``; ``slots`` (the child index at each level) and
    ``proof`` (the concatenated sibling digests), both ordered from leaf to root; ``folded_root``, recomputed from the
    row's current values; and ``verified``, which is true if it matches the recorded root.

    For duplicate or null ids, an unchanged row is checked at the first position matching its id and leaf, and a
    modified row at the first matching its id. Rows with unknown ids get nulls and are not verified.
    """
    entries = _explode_manifest_entries(manifest)
    first_location = F.min(struct(*_TILE_KEY, "place"))
    rows = documents.select(
        _doc_id_key().alias("key"), hash_leaf(columns).alias("node")
    )
    rows = lookup_join(
        rows,
        entries.groupBy("key", "node").agg(first_location.alias("intact")),
        ["key", "node"],
        "left",
    )
    rows = lookup_join(
        rows,
        entries.groupBy("key").agg(first_location.alias("namesake")),
        ["key"],
        "left",
    )
    located_rows = rows.selectExpr(
        "key.doc_id", "node", "coalesce(intact, namesake) AS at"
    )
    rows_to_verify = write_scratch(
        located_rows.select(
            "doc_id", "node", "at.*", monotonically_increasing_id().alias("serial")
        )
    )

    matched_rows = rows_to_verify.where("place IS NOT NULL")
    skewed_tiles = (
        matched_rows.groupBy(*_TILE_KEY)
        .agg(ceil(count("*") / _ROWS_PER_BATCH).alias("lots"))
        .where("lots > 1")
    )
    batches = (
        lookup_join(matched_rows, skewed_tiles, _TILE_KEY, "left")
        .groupBy(*_TILE_KEY, pmod(xxhash64("serial"), "lots"))
        .agg(collect_list(struct("doc_id", "place", "node")).alias("claims"))
    )
    batches_with_tiles = lookup_join(batches, manifest, _TILE_KEY).select(
        "claims", "nodes", "fan_out", "min_levels", "path", "subroot", "root"
    )
    results = union_all(
        batches_with_tiles.mapInArrow(_verify_batches, _VERIFICATION_SCHEMA),
        rows_to_verify.where("place IS NULL").select("doc_id"),
    )
    return results.selectExpr("*", "(folded_root = root) IS TRUE AS verified")


def find_missing_documents(documents: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``source`` and ``leaf`` of manifest entries whose id is not in ``documents``."""
    missing = lookup_join(
        _explode_manifest_entries(manifest),
        documents.select(_doc_id_key().alias("key")).distinct(),
        ["key"],
        "left_anti",
    )
    return missing.selectExpr("key.doc_id", "tree.source", "node AS leaf")


class _MerkleForestBuilder:
    """Builds multiple Merkle trees at once. Tree ids and keys are structs, which makes joins on them null-safe."""

    def __init__(self, scratch: ScratchSpace, fan_out: int, tile_levels: int) -> None:
        self._scratch = scratch
        self._fan_out = fan_out
        self._tile_levels = tile_levels

    def grow(self, leaves: DataFrame) -> list[DataFrame]:
        """Build tile tiers bottom-up from ``tree``, ``key`` and ``node`` rows. Upper-tier keys are child tile ids."""
        tiers = [self._tier(self._numbered(leaves))]
        while not (tiles := tiers[-1].where("NOT is_last")).isEmpty():
            tile_roots = tiles.selectExpr(
                "tree",
                "tile AS key",
                "top AS node",
                "tile AS position",
                "n_tiles AS n_nodes",
            )
            tiers.append(self._tier(tile_roots))
        return tiers

    def descend(self, tiers: list[DataFrame], tree_paths: DataFrame) -> DataFrame:
        """Return the lowest tier with the columns of ``tree_paths``, extending ``path`` down to each tile's root."""
        tree_paths = self._scratch.write(tree_paths) if len(tiers) > 1 else tree_paths
        passthrough_columns = [name for name in tree_paths.columns if name != "path"]
        current_tier = tiers[-1].join(tree_paths, "tree")
        for tier in reversed(tiers[:-1]):
            tile_paths = (
                _build_merkle_paths(current_tier, *passthrough_columns)
                .withColumnRenamed("key", "tile")
                .drop("node")
            )
            current_tier = union_all(
                tier.where("is_last").join(tree_paths, "tree"),
                tier.join(tile_paths, _TILE_KEY),
            )
        return current_tier.drop("n_tiles")

    def _numbered(self, leaves: DataFrame) -> DataFrame:
        """Add each leaf's ``position`` among the ``n_nodes`` of its tree, using a distributed sort."""
        leaves_with_ids = self._scratch.write(
            leaves.withColumn("serial", monotonically_increasing_id())
        )
        sorted_leaves = leaves_with_ids.orderBy("tree", "key", "node", "serial")
        # monotonically_increasing_id stores the row number in the low 33 bits and the partition id above them.
        numbered_leaves = self._scratch.write(
            sorted_leaves.withColumn("serial", monotonically_increasing_id())
        )
        rows = numbered_leaves.withColumn("run", shiftright("serial", 33))
        partition_stats = rows.groupBy("tree", "run").agg(
            count("*").alias("size"), F.min("serial").alias("first")
        )
        tree_window = Window.partitionBy("tree")
        offset = (
            F.sum("size").over(tree_window.orderBy("run")) - col("size") - col("first")
        )
        partition_offsets = partition_stats.select(
            "tree",
            "run",
            offset.alias("shift"),
            F.sum("size").over(tree_window).alias("n_nodes"),
        )
        return lookup_join(rows, partition_offsets, ["tree", "run"]).selectExpr(
            "*", "serial + shift AS position"
        )

    def _tier(self, nodes: DataFrame) -> DataFrame:
        fan_out = self._fan_out
        tile_width = self._fan_out**self._tile_levels

        @arrow_udf("string")
        def compute_tile_roots(tiles: pa.Array, min_levels: pa.Array) -> pa.Array:
            roots = (
                Subtree(tile.as_py(), fan_out, levels.as_py()).top
                for tile, levels in zip(tiles, min_levels)
            )
            return pa.array(roots, pa.string())

        tiles = (
            nodes.selectExpr(
                "*",
                f"position div {tile_width} AS tile",
                f"(n_nodes + {tile_width - 1}) div {tile_width} AS n_tiles",
            )
            .groupBy(*_TILE_KEY, "n_tiles")
            .agg(
                sort_array(collect_list(struct("position", "key", "node"))).alias(
                    "members"
                )
            )
            .selectExpr(
                *(
                    *_TILE_KEY,
                    "n_tiles",
                    "n_tiles = 1 AS is_last",
                    f"{fan_out} AS fan_out",
                ),
                # When a tree has several tiles, even a single-node tile must be hashed through every level.
                f"if(n_tiles = 1, 0, {self._tile_levels}) AS min_levels",
                *(
                    "members.key AS keys",
                    "binary(array_join(members.node, '')) AS nodes",
                ),
            )
        )
        return self._scratch.write(
            tiles.withColumn("top", compute_tile_roots("nodes", "min_levels"))
        )


def _doc_id_key() -> Column:
    return struct(col("doc_id").cast("long").alias("doc_id"))


def _get_tree_roots(tiers: list[DataFrame]) -> DataFrame:
    return union_all(*(tier.where("is_last").select("tree", "top") for tier in tiers))


def _explode_manifest_entries(manifest: DataFrame) -> DataFrame:
    node = f"string(substring(nodes, {DIGEST_CHARS} * place + 1, {DIGEST_CHARS}))"
    entry = f"named_struct('key', key, 'place', place, 'node', {node})"
    return manifest.selectExpr(
        *_TILE_KEY, f"inline(transform(keys, (key, place) -> {entry}))"
    )


def _load_tile(tile: pa.RecordBatch) -> tuple[bytes, Subtree, list[ProofStep]]:
    """Load a tile from a single-row batch, returning its nodes, its subtree and its path to the dataset root."""
    nodes, fan_out, min_levels, path = (
        tile[name][0].as_py() for name in ("nodes", "fan_out", "min_levels", "path")
    )
    return (
        nodes,
        Subtree(nodes, fan_out, min_levels),
        [(ParentNode(step["children"]), step["slot"]) for step in path],
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _node_at(nodes: bytes, index: int) -> bytes:
    return nodes[index * DIGEST_CHARS : (index + 1) * DIGEST_CHARS]


def _build_merkle_paths(tiles: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode tiles into one row per ``key`` and ``node``, each with its ``path`` to the root."""
    path_type = pa.list_(pa.struct({"children": pa.binary(), "slot": pa.int32()}))

    def explode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_single_rows(batches):
            (nodes, subtree, tile_path), keys = _load_tile(tile), tile["keys"].flatten()
            indices = range(len(keys))
            paths = (
                [
                    (parent.children, slot)
                    for parent, slot in subtree.path(index) + tile_path
                ]
                for index in indices
            )
            node_columns = {
                "key": keys,
                "node": pa.array(
                    [_node_at(nodes, index) for index in indices], pa.string()
                ),
                "path": pa.array(paths, path_type),
            }
            yield pa.record_batch(
                {name: tile[name].take([0] * len(keys)) for name in passthrough_columns}
                | node_columns
            )

    output_template = tiles.selectExpr(
        *passthrough_columns,
        "get(keys, 0) AS key",
        "top AS node",
        f"CAST(NULL AS {_PATH_SCHEMA}) AS path",
    )
    return tiles.mapInArrow(explode_tiles, output_template.schema)


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each row's proof and root. Parents are hashed once per tile, and their midstates reused for each row."""
    for tile in _iter_single_rows(batches):
        nodes, subtree, tile_path = _load_tile(tile)
        doc_ids, indices, leaves = tile["claims"].flatten().flatten()
        paths = [subtree.path(index) + tile_path for index in indices.to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "leaf": pa.array(
                    [_node_at(nodes, index) for index in indices.to_pylist()],
                    pa.string(),
                ),
                "subroot": pa.repeat(tile["subroot"][0], len(paths)),
                "root": pa.repeat(tile["root"][0], len(paths)),
                "slots": pa.array(
                    [[slot for _, slot in path] for path in paths], pa.list_(pa.int32())
                ),
                "proof": pa.array(map(siblings, paths), pa.string()),
                "folded_root": pa.array(
                    map(fold, leaves.cast(pa.binary()).to_pylist(), paths), pa.string()
                ),
            }
        )
