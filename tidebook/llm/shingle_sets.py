"""Represent documents as sets of word shingles, keeping only the shingles shared with another set.

Shingles and sets are identified by 64-bit hashes. A set's ID is a content hash, so exact duplicates map to the
same set from the start, and text is never shuffled. A *posting* is a (shingle, set ID) pair. Postings are
packed for the shuffle into one row per text slice and bucket.

A shingle's *frequency*, the number of sets containing it, is computed in one of two ways. Postings of a rare
shingle are counted in that shingle's bucket. A *common* shingle could occur in every set, so its postings are
never collected in one task and are counted with partial aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from tidebook.llm import arrays
from tidebook.llm.columns import map_texts
from tidebook.llm.words import SPLIT_ON_WHITESPACE, hash_shingles, split_words
from tidebook.llm.workers import with_memory_cleanup
from tidebook.operators.joins import lookup_join, union_all
from tidebook.session import (
    ScratchSpace,
    with_shuffle_cleanup,
    bind_to_session,
    get_shuffle_partitions,
)

EMPTY_SET_ID = 0

# A shingle is common if it occurs in at least this many sets.
_COMMON_SHINGLE_THRESHOLD = 32
# The empty set has no postings, so its ID can serve as a sentinel that marks a shingle as common.
_COMMON_SHINGLE_MARKER = EMPTY_SET_ID
_POSTINGS_PER_BUCKET = 2_000_000


def fingerprint_shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return a struct with the ``set_id`` and ``size`` of a text's shingle set."""

    def fingerprint(texts: pa.Array) -> pa.Array:
        sets = _ShingleSets.of(texts, shingle_size)
        return pa.StructArray.from_arrays([sets.ids, sets.sizes], ["set_id", "size"])

    return map_texts(text, lambda: fingerprint, "set_id long, size long")


def find_candidate_sets(
    texts: DataFrame,
    sets: DataFrame,
    shingle_size: int,
    min_percent: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Filter the texts' distinct ``sets`` (``set_id``, ``size``, ``copies``) to near-duplicate candidates.

    A candidate shares at least ``min_percent`` of its shingles with other sets. Adds ``shingles``, the shared
    shingles in a global rarest-first order; ``prefix``, the number of leading shingles that any matching set must
    overlap; and ``list_entries``, the total length of that prefix's posting lists.
    """
    spark = sets.sparkSession
    n_postings = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(spark), -(-n_postings // _POSTINGS_PER_BUCKET)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in arrays.slice_texts(batch["text"]):
                yield _partition_postings(
                    _ShingleSets.of(batch["text"][text_slice], shingle_size), n_buckets
                )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, set_ids, frequencies in _iter_shared_postings(batches):
            yield _pack_buckets(
                set_ids % n_buckets,
                shingles=shingles,
                owners=set_ids,
                holders=frequencies,
            )

    def build_candidates(
        shared_postings: pa.Table, bucketed_sets: pa.Table
    ) -> pa.Table:
        return _build_candidate_table(
            shared_postings, bucketed_sets.sort_by("set_id"), min_percent
        )

    # A posting's bucket depends on its slice. Sorting keeps the slices deterministic across task retries.
    shared_postings = (
        texts.sortWithinPartitions(xxhash64("text"))
        .mapInArrow(
            with_memory_cleanup(emit_postings),
            "bucket int, shingles binary, owners binary",
        )
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            count_frequencies,
            "bucket int, shingles binary, owners binary, holders binary",
        )
    )
    bucketed_sets = sets.select(
        "set_id",
        "size",
        "copies",
        pmod("set_id", lit(n_buckets)).cast("int").alias("owner_bucket"),
    )
    schema = "set_id long, size long, copies long, shingles array<long>, prefix int, list_entries long, n_rare int"
    assembled = (
        shared_postings.groupBy("bucket")
        .cogroup(bucketed_sets.groupBy("owner_bucket"))
        .applyInArrow(build_candidates, schema)
    )
    candidates = bind_to_session(spark, scratch.write(with_shuffle_cleanup(assembled)))

    # Signatures use the prefix plus one more shingle. The order of the remaining shingles does not matter.
    needs_sort = expr("n_rare <= prefix AND n_rare < size(shingles)")
    sorted_candidates = scratch.write(
        _sort_common_shingles(candidates.where(needs_sort), candidates)
    )
    return union_all(candidates.where(~needs_sort), sorted_candidates).drop("n_rare")


def _sort_common_shingles(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Sort the common shingles of ``sets``, which follow the rare ones, by their frequency in ``candidates``."""
    explode_common = "explode(slice(shingles, n_rare + 1, size(shingles))) AS shingle"
    frequencies = (
        candidates.selectExpr(explode_common)
        .groupBy("shingle")
        .agg(count("*").alias("holders"))
    )
    with_frequencies = lookup_join(
        sets.selectExpr("set_id", explode_common), frequencies, ["shingle"]
    )
    ranked = with_frequencies.groupBy("set_id").agg(
        expr("sort_array(collect_list(struct(holders, shingle))) AS common")
    )
    prefix_frequencies = "slice(common.holders, 1, prefix - n_rare)"
    return sets.join(ranked, "set_id").selectExpr(
        *("set_id", "size", "copies", "prefix"),
        "concat(slice(shingles, 1, n_rare), common.shingle) AS shingles",
        f"aggregate({prefix_frequencies}, list_entries, (total, holders) -> total + holders) AS list_entries",
    )


@dataclass(frozen=True)
class _ShingleSets:
    """The distinct shingles of each text in a batch, concatenated into one flat array."""

    shingles: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> _ShingleSets:
        words = split_words(texts, SPLIT_ON_WHITESPACE)
        hashes, offsets = hash_shingles(words.hashes(), words.offsets, shingle_size)
        for row in np.split(hashes, offsets[1:-1]):
            row.sort()
        is_first = arrays.run_start_mask(hashes)
        is_first[offsets[offsets < len(hashes)]] = True
        distinct_indices = np.flatnonzero(is_first)
        shingles = hashes[distinct_indices].view(np.int64)
        offsets = np.searchsorted(distinct_indices, offsets)
        return cls(shingles, np.diff(offsets), arrays.row_sums(shingles, offsets))


def _partition_postings(sets: _ShingleSets, n_buckets: int) -> pa.RecordBatch:
    """Partition a slice's postings into buckets by shingle.

    A shingle that is already common within the slice needs no counting, so its bucket receives only a marker. Its
    postings are bucketed by set ID instead, each with a marker, so a shingle found in every document causes no skew.
    """
    is_first_occurrence = np.zeros(len(sets.ids), bool)
    is_first_occurrence[np.unique(sets.ids, return_index=True)[1]] = True
    shingles = sets.shingles[np.repeat(is_first_occurrence, sets.sizes)]
    set_ids = np.repeat(sets.ids[is_first_occurrence], sets.sizes[is_first_occurrence])

    sorted_shingles = np.sort(shingles)
    shifted = sorted_shingles[_COMMON_SHINGLE_THRESHOLD - 1 :]
    common_shingles = arrays.distinct(
        shifted[shifted == sorted_shingles[: len(shifted)]]
    )
    is_common = pc.is_in(shingles, pa.array(common_shingles)).to_numpy(
        zero_copy_only=False
    )
    partition_keys = np.where(is_common, set_ids, shingles)
    return _pack_buckets(
        np.concatenate([partition_keys, partition_keys[is_common], common_shingles])
        % n_buckets,
        shingles=np.concatenate([shingles, shingles[is_common], common_shingles]),
        owners=np.concatenate(
            [
                set_ids,
                np.full(is_common.sum() + len(common_shingles), _COMMON_SHINGLE_MARKER),
            ]
        ),
    )


def _iter_shared_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a bucket's postings whose shingle occurs in multiple sets, along with the shingle frequencies.

    Postings of common shingles are flushed after each batch so that they do not accumulate in memory.
    """
    shingles = set_ids = np.empty(0, np.int64)
    frequencies = np.empty(0, np.uint8)
    for batch in batches:
        shingles, set_ids, frequencies = _deduplicate_and_count_postings(
            np.concatenate([shingles, _unpack_column(batch["shingles"])]),
            np.concatenate([set_ids, _unpack_column(batch["owners"])]),
        )
        is_common = frequencies == _COMMON_SHINGLE_THRESHOLD
        should_flush = is_common & (set_ids != _COMMON_SHINGLE_MARKER)
        yield shingles[should_flush], set_ids[should_flush], frequencies[should_flush]
        set_ids[is_common] = _COMMON_SHINGLE_MARKER
        should_buffer = ~is_common | arrays.run_start_mask(shingles)
        shingles = shingles[should_buffer]
        set_ids = set_ids[should_buffer]
        frequencies = frequencies[should_buffer]
    is_shared = (frequencies > 1) & (frequencies < _COMMON_SHINGLE_THRESHOLD)
    yield shingles[is_shared], set_ids[is_shared], frequencies[is_shared]


def _deduplicate_and_count_postings(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct postings sorted by shingle, with shingle frequencies capped at the common threshold."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]
    is_run_start = arrays.run_start_mask(shingles)
    tie_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    set_ids[tie_indices] = set_ids[
        tie_indices[np.lexsort((set_ids[tie_indices], shingles[tie_indices]))]
    ]
    is_first = arrays.run_start_mask(shingles, set_ids)
    shingles = shingles[is_first]
    set_ids = set_ids[is_first]

    offsets = arrays.run_offsets(shingles)
    lengths = np.diff(offsets)
    frequencies = np.minimum(lengths, _COMMON_SHINGLE_THRESHOLD).astype(np.uint8)
    frequencies[
        np.searchsorted(
            offsets, np.flatnonzero(set_ids == _COMMON_SHINGLE_MARKER), "right"
        )
        - 1
    ] = _COMMON_SHINGLE_THRESHOLD
    return shingles, set_ids, np.repeat(frequencies, lengths)


def _build_candidate_table(
    shared_postings: pa.Table, sets: pa.Table, min_percent: int
) -> pa.Table:
    set_indices = np.searchsorted(
        sets["set_id"].to_numpy(),
        _unpack_column(shared_postings["owners"].combine_chunks()),
    )
    min_overlap = -(-sets["size"].to_numpy() * min_percent // 100)
    # Duplicates in different slices may route a posting both by shingle and by set ID, so this prefilter can overcount.
    keep_mask = (np.bincount(set_indices, minlength=len(sets)) >= min_overlap)[
        set_indices
    ]
    set_indices = set_indices[keep_mask]
    shingles = _unpack_column(shared_postings["shingles"].combine_chunks())[keep_mask]
    frequencies = _unpack_column(shared_postings["holders"].combine_chunks(), np.uint8)[
        keep_mask
    ]
    order = np.lexsort((shingles, frequencies, set_indices))
    order = order[arrays.run_start_mask(set_indices[order], shingles[order])]

    n_shared = np.bincount(set_indices[order], minlength=len(sets))
    is_candidate = n_shared >= min_overlap
    order = order[is_candidate[set_indices[order]]]
    offsets = arrays.lengths_to_offsets(n_shared[is_candidate])
    prefix_lengths = (n_shared - min_overlap + 1)[is_candidate]
    is_rare = frequencies[order] < _COMMON_SHINGLE_THRESHOLD
    entry_offsets = arrays.lengths_to_offsets(frequencies[order] * is_rare)
    candidates = sets.select(["set_id", "size", "copies"]).filter(
        pa.array(is_candidate)
    )
    return (
        candidates.append_column(
            "shingles", arrays.pack_lists(shingles[order], offsets)
        )
        .append_column("prefix", pa.array(prefix_lengths, pa.int32()))
        .append_column(
            "list_entries",
            pa.array(
                entry_offsets[offsets[:-1] + prefix_lengths]
                - entry_offsets[offsets[:-1]]
            ),
        )
        .append_column(
            "n_rare",
            pa.array(np.diff(arrays.lengths_to_offsets(is_rare)[offsets]), pa.int32()),
        )
    )


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row per bucket. The stable sort keeps a set's postings adjacent, so they compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = arrays.run_offsets(buckets[order])
    packed = {
        name: arrays.pack_bytes(values[order], offsets).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack_column(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return arrays.unpack_bytes(column)[0].view(dtype)
