"""Map-side combiner for connected components."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flatten_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each connected component in a batch of edges with a star graph centred on its lowest-ranked node.

    Edges have the columns ``source``, ``target``, ``source_rank`` and ``target_rank``.
    """
    for edges in batches:
        endpoints = pa.concat_arrays(
            [edges["source"], edges["target"]]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [edges["source_rank"], edges["target_rank"]]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        endpoint_indices = np.argsort(rank_order)[endpoints.indices].reshape(
            2, len(edges)
        )

        parents = np.arange(len(nodes))
        while (
            is_unmerged := parents[endpoint_indices[0]] != parents[endpoint_indices[1]]
        ).any():
            root_pairs = parents[endpoint_indices[:, is_unmerged]]
            np.minimum.at(parents, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield pa.record_batch({"source": nodes, "target": nodes.take(parents)})
