"""Detect benchmark contamination in a corpus using a set containment join with prefix filtering.

Each *window* of a benchmark item is a set of short shingles, all of which a matching document must contain. At
that threshold the prefix filter needs only one shingle, and the rarest in the corpus is the most selective:

1. The first pass counts the benchmark's shingles across all documents and selects the rarest for each window.
2. The second pass emits the positions of these prefixes with their context words, which are joined to the windows.
3. Candidates are kept if the window fits within the document bounds, and are then verified word by word.

The benchmark can be any size. Only a fixed-size Bloom filter is broadcast, and it removes nearly all corpus
shingles before the join. Document texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
)

from tidebook.llm import arrays
from tidebook.llm.columns import sha256_digest, map_texts
from tidebook.llm.words import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    hash_shingles,
    split_words,
)
from tidebook.llm.workers import broadcasting, with_memory_cleanup
from tidebook.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    unique_column_name,
)
from tidebook.session import write_scratch

_SHINGLE_WORDS = 4
# The Bloom filter has 2^20 64-bit cells (8 MB). Each shingle sets three bits in one cell, selected by parts of its hash.
_BLOOM_INDEX_BITS = 20
_BIT_SHIFTS = (0, 6, 12)

_CANDIDATES_SCHEMA = (
    "array<struct<shingle long, position int, lead int, context array<binary>>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Find every occurrence in ``documents`` of ``window_words`` consecutive words from a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window_words`` forms a single window. Null texts and texts without words produce no words or windows.

    Returns one row per input row with ``doc_id``, ``text_digest``, ``n_words``, ``hit_words`` (sorted zero-based
    positions of all matched words) and ``item_ids`` (sorted). Benchmark rows that share an ``item_id`` count as one
    item. An item with a null ID contributes to ``hit_words`` but not to ``item_ids``.
    """
    windows = write_scratch(_build_benchmark_windows(benchmark, window_words))
    distinct_windows = windows.drop("item_id").dropDuplicates(["window_key"])
    width = least(size("words"), lit(_SHINGLE_WORDS))
    widths = sorted(row[0] for row in windows.select(width).distinct().collect())
    prefixes = _select_prefix_shingles(distinct_windows, documents, widths)
    with broadcasting(
        documents.sparkSession, _build_bloom_filter(prefixes)
    ) as bloom_filter:
        scanned = write_scratch(
            _scan_for_candidates(documents, bloom_filter, widths, window_words)
        )

    # Deduplicate by digest so that identical texts are verified only once.
    candidates = scanned.where("size(places) > 0").dropDuplicates(["text_digest"])
    occurrences = (
        lookup_join(
            candidates.selectExpr("text_digest", "n_words", "inline(places)"),
            prefixes,
            ["shingle"],
        )
        .selectExpr("*", "position - offset AS start")
        .where("size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)")
        .where("slice(context, greatest(lead - offset, 0) + 1, size(words)) = words")
        .selectExpr(
            "text_digest",
            "window_key",
            "sequence(start, start + size(words) - 1) AS hit",
        )
    )
    matches = occurrences.groupBy("text_digest", "window_key").agg(
        flatten(collect_list("hit")).alias("hit")
    )
    hits = (
        lookup_join(
            matches, windows.select("window_key", "item_id").distinct(), ["window_key"]
        )
        .groupBy("text_digest")
        .agg(
            flatten(collect_set("hit")).alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return lookup_join(
        scanned.drop("places"), hits, ["text_digest"], "left"
    ).selectExpr(
        "doc_id",
        "text_digest",
        "n_words",
        *(
            f"sort_array(array_distinct(coalesce({name}, array()))) AS {name}"
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    key = unique_column_name(documents, "_digest")
    matches = find_contamination(documents, benchmark, window_words=window_words).where(
        "size(hit_words) > 0"
    )
    contaminated = write_scratch(
        matches.select(col("text_digest").alias(key)).distinct()
    )
    return size_aware_lookup_join(
        documents.withColumn(key, sha256_digest("text")),
        contaminated,
        [key],
        "left_anti",
    ).drop(key)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``words`` and ``shingles`` of each item's sliding windows. Identical windows share a ``window_key``."""
    width = min(_SHINGLE_WORDS, window_words)

    def tokenize_and_shingle(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        hashes, offsets = hash_shingles(words.hashes(), words.offsets, width)
        fields = _extract_word_spans(
            words, words.offsets[:-1], words.counts
        ), arrays.pack_lists(hashes.view(np.int64), offsets)
        return pa.StructArray.from_arrays(fields, ["words", "shingles"])

    item = map_texts(
        "text",
        lambda: tokenize_and_shingle,
        "words array<binary>, shingles array<long>",
    )
    windows_expr = f"""
        transform(sequence(1, greatest(size(item.words) - {window_words - 1}, 1)), start -> struct(
            slice(item.words, start, {window_words}) AS words,
            slice(item.shingles, start, {window_words - width + 1}) AS shingles))"""
    return (
        benchmark.select("item_id", item.alias("item"))
        .selectExpr("item_id", f"inline({windows_expr})")
        .where("size(words) > 0")
        .withColumn(
            "window_key",
            sha256_digest(array_join(col("words").cast("array<string>"), " ")),
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, documents: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``, dropping windows with a shingle not in the corpus."""
    shingles = windows.select(
        "window_key", posexplode("shingles").alias("offset", "shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_texts(batch["text"]):
                hashes, *_ = _probe_bloom_filter(
                    split_words(batch["text"][chunk], SPLIT_ON_PUNCTUATION),
                    bloom_filter.value,
                    widths,
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "uses"]
                )

    with broadcasting(
        documents.sparkSession, _build_bloom_filter(shingles)
    ) as bloom_filter:
        counts = documents.select("text").mapInArrow(
            with_memory_cleanup(count_shingles), "shingle long, uses long"
        )
        rarest = (
            lookup_join(
                shingles,
                counts.groupBy("shingle").agg(F.sum("uses").alias("uses")),
                ["shingle"],
                "left",
            )
            .groupBy("window_key")
            .agg(
                expr(
                    "min(struct(coalesce(uses, 0) AS uses, shingle, offset)) AS rarest"
                )
            )
            .where("rarest.uses > 0")
            .select("window_key", "rarest.shingle", "rarest.offset")
        )
        return write_scratch(
            windows.select("window_key", "words").join(rarest, "window_key")
        )


def _scan_for_candidates(
    documents: DataFrame,
    bloom_filter: Broadcast,
    widths: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Find each row's candidate prefix matches (``places``). Each ``context`` starts ``lead`` words before its match."""

    def find_candidates(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        hashes, starts, width = _probe_bloom_filter(words, bloom_filter.value, widths)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        position = starts - words.offsets[rows]
        # A shingle shorter than _SHINGLE_WORDS can only match a whole window, so it needs no extra context.
        margin = np.where(width < _SHINGLE_WORDS, 0, window_words - width)
        lead = np.minimum(position, margin)
        context = _extract_word_spans(
            words,
            starts - lead,
            lead + np.minimum(words.offsets[rows + 1] - starts, width + margin),
        )
        fields = hashes, position.astype(np.int32), lead.astype(np.int32), context
        candidates = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "lead", "context"]
        )
        candidates_by_row = arrays.pack_lists(
            candidates, np.searchsorted(starts, words.offsets)
        )
        return pa.StructArray.from_arrays(
            [words.counts, candidates_by_row], ["n_words", "places"]
        )

    scanned = map_texts(
        "text", lambda: find_candidates, f"n_words long, places {_CANDIDATES_SCHEMA}"
    ).alias("scanned")
    rows = documents.select(
        "doc_id", sha256_digest("text").alias("text_digest"), scanned
    )
    return rows.select("doc_id", "text_digest", "scanned.*")


def _extract_word_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each span of words as a list of binary values."""
    tokens = words.vocabulary.take(words.codes[arrays.ranges(starts, lengths)]).cast(
        pa.binary()
    )
    return arrays.pack_lists(tokens, arrays.lengths_to_offsets(lengths))


def _build_bloom_filter(shingles: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``shingle`` column, collecting at most one row per cell to the driver."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    cell = shiftrightunsigned("shingle", 64 - _BLOOM_INDEX_BITS).alias("cell")
    nonzero_cells = (
        shingles.groupBy(cell).agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    )
    bloom_filter = np.zeros(2**_BLOOM_INDEX_BITS, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(
    words: TokenizedTexts, bloom_filter: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Return the shingles that pass the filter, sorted by position, as three rows: hash, first word index and width."""
    word_hashes = words.hashes()
    candidates = np.empty((3, 0), np.int64)
    for width in widths:
        hashes, offsets = hash_shingles(word_hashes, words.offsets, width)
        cells = bloom_filter[
            (hashes >> np.uint64(64 - _BLOOM_INDEX_BITS)).view(np.int64)
        ]
        hits = np.flatnonzero(cells)
        for shift in _BIT_SHIFTS:
            bit = np.uint64(1) << (hashes[hits] >> np.uint64(shift) & np.uint64(63))
            hits = hits[cells[hits] & bit != 0]
        rows = np.searchsorted(offsets, hits, "right") - 1
        starts = hits - offsets[rows] + words.offsets[rows]
        candidates = np.hstack(
            [
                candidates,
                [hashes[hits].view(np.int64), starts, np.full_like(hits, width)],
            ]
        )
    return candidates.take(np.argsort(candidates[1]), axis=1)
