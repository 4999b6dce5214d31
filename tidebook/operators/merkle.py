"""Build a binary Keccak-256 Merkle tree with a proof for every leaf, in the format distributor contracts verify.

Each parent is the hash of its two children in sorted order, so proofs need no left/right flags. An unpaired node
at the end of a level is promoted unchanged. Each task builds one subtree, or *tile*, and the tile roots become the
leaves of the next tier, so neither a task nor the driver has to hold all leaves.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tidebook.functions.keccak import hash_batch
from tidebook.session import write_scratch

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_merkle_proofs(leaves: DataFrame, tile_levels: int = 14) -> DataFrame:
    """Return the bottom-up ``proof`` and the ``root`` for rows with a zero-based ``position`` and a binary ``leaf``."""
    tile_id = shiftright("position", tile_levels).alias("tile")
    leaves_by_tile = leaves.select("position", "leaf", tile_id).groupBy("tile")
    tile_proofs = write_scratch(
        leaves_by_tile.applyInArrow(
            _build_tile_proofs,
            "position long, tile long, proof array<binary>, root binary",
        )
    )
    if tile_proofs.where("tile > 0").isEmpty():
        return tile_proofs.drop("tile")
    tile_roots = tile_proofs.selectExpr("tile AS position", "root AS leaf").distinct()
    upper_proofs = build_merkle_proofs(tile_roots, tile_levels).selectExpr(
        "position AS tile", "proof AS rest", "root"
    )
    return (
        tile_proofs.drop("root")
        .join(upper_proofs, "tile")
        .selectExpr("position", "concat(proof, rest) AS proof", "root")
    )


def _build_tile_proofs(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("position")
    levels = [tile["leaf"].combine_chunks()]
    node_indices = np.arange(len(tile))
    siblings = np.empty((len(tile), 0), np.int64)
    while (level_size := len(level := levels[-1])) > 1:
        level_offset = sum(map(len, levels)) - level_size
        siblings = np.column_stack(
            [
                siblings,
                np.where(
                    node_indices ^ 1 < level_size, level_offset + (node_indices ^ 1), -1
                ),
            ]
        )
        children = level[: level_size - 1 : 2], level[1::2]
        parents = hash_batch(
            pc.binary_join_element_wise(
                pc.min_element_wise(*children), pc.max_element_wise(*children), b""
            )
        )
        levels.append(pa.concat_arrays([parents, level[2 * len(parents) :]]))
        node_indices //= 2
    offsets = np.append(0, np.cumsum((siblings >= 0).sum(axis=1))).astype(np.int32)
    proofs = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(levels).take(siblings[siblings >= 0])
    )
    root = pa.repeat(levels[-1][0], len(tile))
    return pa.table(
        {
            "position": tile["position"],
            "tile": tile["tile"],
            "proof": proofs,
            "root": root,
        }
    )
