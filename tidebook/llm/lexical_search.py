"""Exact BM25 search (k1 = 1.2, b = 0.25) over an index whose posting lists are split into blocks of similar documents.

The index is sharded by document. Each task indexes the documents it reads (``posting_blocks``), so postings are
never shuffled, and even a term found in every document has a short list per shard. Only per-shard document
frequencies are aggregated globally. Queries are broadcast in bounded batches, and the per-task top-k results are merged.

Scores are integers, so they do not depend on summation order. Let N be the number of documents with at least one
term and L their total term count. A term with document frequency df has weight floor(1000 ln((2N + 2) / (2 df + 1))).
With term frequency tf in a document of n terms, its impact is 10^9 tf div (1000 tf + 12 m), where
m = 75 + (25 n N div L). A document's score is the sum of weight times impact over the query terms, including repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tidebook.llm import arrays
from tidebook.llm.columns import sha256_digest, map_texts
from tidebook.llm.posting_blocks import MAX_IMPACT, TopKCollector, IndexShard
from tidebook.llm.words import (
    SPLIT_ON_PUNCTUATION,
    count_words,
    hash_binaries,
    split_words,
)
from tidebook.llm.workers import broadcasting, with_memory_cleanup
from tidebook.operators.joins import lookup_join, union_all
from tidebook.session import ScratchSpace, write_scratch

_SHARD_SCHEMA = "terms array<binary>, holders array<long>, data binary"
_CANDIDATE_SCHEMA = "query binary, doc_id long, score long"
# Size of the bitmap that restricts which terms are indexed, regardless of the vocabulary size.
_FILTER_BITS = 2**24
# Each query's candidates are first ranked in this many buckets, so no task receives the full results of all shards.
_MERGE_GROUPS = 256


@dataclass(frozen=True)
class SearchIndex:
    """An index directory with three tables: ``shards``, ``lexicon`` (term weights) and ``scope`` (the term filter)."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")


def write_search_index(
    documents: DataFrame,
    folder: str,
    *,
    vocabulary: DataFrame | None = None,
    block_size: int = 32,
    shard_postings: int = 2**19,
) -> SearchIndex:
    """Index the full ``text`` of every document and write the index to a new folder.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts
    have no terms and are ignored. Every other row counts as a document, including duplicates.

    Args:
        vocabulary: rows whose ``text`` contains all terms that will be queried. Other terms get no posting lists,
            which makes the index about ten times smaller without affecting scores.
        block_size: the average number of documents per block in a long posting list.
        shard_postings: the approximate number of postings per shard, which a task holds in memory at once.
    """
    spark = documents.sparkSession
    documents = documents.select(col("doc_id").cast("long"), "text")
    doc_lengths = documents.select(
        map_texts("text", lambda: _count_terms, "long").alias("n")
    )
    corpus_stats = _CorpusStats(
        *doc_lengths.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first()
    )
    index = SearchIndex(spark, folder)
    _build_term_filter(spark, vocabulary).write.parquet(f"{folder}/scope")

    with broadcasting(spark, _collect_bitmap(index["scope"])) as term_filter:

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[chunk]
                for batch in batches
                for chunk in arrays.slice_texts(batch["text"])
            )
            vectors = (
                _vectors(chunk, corpus_stats, term_filter.value) for chunk in chunks
            )
            return (
                _build_shard_row(shard_batch, block_size)
                for shard_batch in _rebatch_by_postings(vectors, shard_postings)
            )

        # Each shard is a multi-megabyte row. Keep row groups small so readers do not load hundreds of shards at once.
        parquet_options = {
            "parquet.block.size": 8 * 2**20,
            "parquet.page.size.row.check.min": 1,
        }
        documents.mapInArrow(
            with_memory_cleanup(build_shards), _SHARD_SCHEMA
        ).write.options(**parquet_options).parquet(f"{folder}/shards")

    doc_freqs = index["shards"].selectExpr(
        "inline(arrays_zip(terms, holders)) AS (term, holders)"
    )
    weight = floor(
        1000 * log((2.0 * corpus_stats.n_documents + 2) / (2 * F.sum("holders") + 1))
    )
    doc_freqs.groupBy("term").agg(weight.alias("weight")).write.parquet(
        f"{folder}/lexicon"
    )
    return index


def search(
    index: SearchIndex, queries: DataFrame, top: int = 20, *, batch_terms: int = 2**18
) -> DataFrame:
    """Return the ``top`` documents with a positive ``score`` for each query (``item_id``, ``text``), ranked from 1.

    Ties are broken by ``doc_id``, nulls last. Duplicate query rows count once; rows that share only an ID are ranked
    separately. A query without terms returns no results, and terms outside the index vocabulary raise ``ValueError``.
    Queries are broadcast in batches of about ``batch_terms`` terms, and each batch takes one pass over the index.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    keyed = queries.select("item_id", "text", sha256_digest("text").alias("query"))
    with ScratchSpace() as scratch:
        terms = scratch.write(
            keyed.dropDuplicates(["query"]).select(
                "query", inline(_extract_terms("text"))
            )
        )
        if (
            not lookup_join(terms, index["scope"], ["cell"], "left")
            .where("(bit & bits = bit) IS NOT TRUE")
            .isEmpty()
        ):
            raise ValueError(
                "a query has a term that lies outside the vocabulary of the index"
            )
        term_freqs = terms.groupBy("query", "term").count()
        weighted = lookup_join(term_freqs, index["lexicon"], ["term"]).selectExpr(
            "query", "term", "count * weight AS weight"
        )
        grouped = weighted.groupBy("query").agg(
            collect_list(struct("term", "weight")).alias("each")
        )
        vectors = scratch.write(
            grouped.selectExpr("query", "each.term AS terms", "each.weight AS weights")
        )

        batch_results = [index.spark.createDataFrame([], _CANDIDATE_SCHEMA)]
        for query_batch in _batch_queries(
            vectors.toLocalIterator(prefetchPartitions=True), batch_terms, top
        ):
            with broadcasting(index.spark, query_batch) as broadcast:
                search_partition = with_memory_cleanup(
                    lambda shards: _search_shards(
                        shards, _QueryBatch(*broadcast.value), top
                    )
                )
                batch_results.append(
                    scratch.write(
                        index["shards"]
                        .select("terms", "data")
                        .mapInArrow(search_partition, _CANDIDATE_SCHEMA)
                    )
                )
        partial_top_k = _select_top_k(
            union_all(*batch_results), top, pmod(xxhash64("doc_id"), lit(_MERGE_GROUPS))
        )
        ranked = write_scratch(_select_top_k(partial_top_k, top))
    items = keyed.select("item_id", "query").distinct()
    return lookup_join(items, ranked, ["query"]).select(
        "item_id", "rank", "doc_id", "score"
    )


class _CorpusStats(NamedTuple):
    n_documents: int
    n_terms: int

    def impacts(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        # For a long document in a corpus of billions, the product overflows 64 bits even though the quotient is small.
        norms = (
            75
            + 25 * doc_lengths.astype(object) * self.n_documents // max(self.n_terms, 1)
        ).astype(np.int64)
        return (
            1000
            * MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + 12 * norms[doc_indices])
        )


class _QueryBatch(NamedTuple):
    """A batch of queries stored as a ragged array of weighted terms, dictionary-encoded as ``codes`` into ``vocabulary``."""

    keys: list[bytes]
    offsets: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray
    weights: np.ndarray


def _count_terms(texts: pa.Array) -> pa.Array:
    return pa.array(count_words(texts, SPLIT_ON_PUNCTUATION))


def _bitmap_positions(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's bitmap position as the index of a 64-bit cell and a bit mask within it."""
    positions = (hash_binaries(terms) % np.uint64(_FILTER_BITS)).view(np.int64)
    return positions >> 6, 1 << (positions & 63)


def _extract_terms(text_col: str) -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        columns = [
            words.vocabulary.cast(pa.binary()),
            *_bitmap_positions(words.vocabulary),
        ]
        terms = pa.StructArray.from_arrays(columns, ["term", "cell", "bit"])
        return arrays.pack_lists(terms.take(words.codes), words.offsets)

    return map_texts(
        text_col, lambda: tokenize, "array<struct<term: binary, cell: long, bit: long>>"
    )


def _build_term_filter(spark: SparkSession, vocabulary: DataFrame | None) -> DataFrame:
    """Build the bitmap cells for the terms to index. A term whose bit collides with one of them is also indexed."""
    if vocabulary is None:
        return spark.range(_FILTER_BITS // 64, numPartitions=1).selectExpr(
            "id AS cell", "-1L AS bits"
        )
    return (
        vocabulary.select(inline(_extract_terms("text")))
        .groupBy("cell")
        .agg(bit_or("bit").alias("bits"))
    )


def _collect_bitmap(term_filter: DataFrame) -> np.ndarray:
    cells = term_filter.toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _vectors(
    documents: pa.RecordBatch, corpus_stats: _CorpusStats, bitmap: np.ndarray
) -> pa.RecordBatch:
    """Return the ``doc_id``, indexed ``terms`` and ``impacts`` of each document with at least one indexed term."""
    words = split_words(documents["text"], SPLIT_ON_PUNCTUATION)
    cells, bits = _bitmap_positions(words.vocabulary)
    is_indexed = bitmap[cells] & bits != 0
    positions = np.flatnonzero(is_indexed[words.codes])
    codes = (np.cumsum(is_indexed) - 1)[words.codes[positions]]
    pairs = np.sort(
        arrays.offsets_to_row_indices(np.searchsorted(positions, words.offsets)) << 32
        | codes
    )
    runs = arrays.run_offsets(pairs)
    rows = pairs[runs[:-1]] >> 32
    codes = pairs[runs[:-1]].astype(np.int32)

    offsets = arrays.run_offsets(rows)
    terms = pa.DictionaryArray.from_arrays(
        codes, words.vocabulary.filter(is_indexed).cast(pa.binary())
    )
    flat_columns = {
        "terms": terms,
        "impacts": corpus_stats.impacts(np.diff(runs), rows, words.counts),
    }
    columns = {
        name: arrays.pack_lists(values, offsets)
        for name, values in flat_columns.items()
    }
    return pa.record_batch(
        {"doc_id": documents["doc_id"].take(rows[offsets[:-1]]), **columns}
    )


def _rebatch_by_postings(
    batches: Iterable[pa.RecordBatch], target_postings: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch vectors to about ``target_postings`` each. A document counts as at least 32 to bound posting list length."""
    buffer, size = [], 0
    for batch in batches:
        sizes = np.maximum(pc.list_value_length(batch["terms"]).to_numpy(), 32)
        for chunk in arrays.slice_by_size(sizes, max(target_postings // 8, 1)):
            buffer.append(batch[chunk])
            if (size := size + sizes[chunk].sum()) >= target_postings:
                yield pa.concat_batches(buffer)
                buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_row(vectors: pa.RecordBatch, block_size: int) -> pa.RecordBatch:
    terms, (impacts, offsets) = vectors["terms"].flatten(), arrays.unpack_lists(
        vectors["impacts"]
    )
    codes = terms.indices.to_numpy()
    doc_freqs = np.bincount(codes)
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    term_ids = np.argsort(by_frequency)[codes]
    order = np.argsort(arrays.offsets_to_row_indices(offsets) << 32 | term_ids)
    shard = IndexShard.build(
        vectors["doc_id"], offsets, term_ids[order], impacts[order], block_size
    )

    used_codes = by_frequency[: np.count_nonzero(doc_freqs)]
    lexicon = {
        "terms": terms.dictionary.take(used_codes),
        "holders": doc_freqs[used_codes],
    }
    columns = {
        name: arrays.pack_lists(values, [0, len(used_codes)])
        for name, values in lexicon.items()
    }
    return pa.record_batch({**columns, "data": pa.array([shard.to_bytes()])})


def _batch_queries(
    queries: Iterable[Row], batch_terms: int, top: int
) -> Iterator[tuple]:
    """Yield the :class:`_QueryBatch` fields for each batch. A query's terms and ``top`` results count toward batch size."""

    def encode_batch(rows: list[Row]) -> tuple:
        terms = pa.array(
            [term for row in rows for term in row.terms], pa.binary()
        ).dictionary_encode()
        weights, offsets = arrays.unpack_lists(pa.array([row.weights for row in rows]))
        return (
            [row.query for row in rows],
            offsets,
            terms.dictionary,
            terms.indices.to_numpy(),
            weights,
        )

    batch, size = [], 0
    for query in queries:
        batch.append(query)
        if (size := size + len(query.terms) + top) >= batch_terms:
            yield encode_batch(batch)
            batch, size = [], 0
    if batch:
        yield encode_batch(batch)


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries: _QueryBatch, top: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k documents for each query. Results from earlier shards allow more pruning in later ones."""
    collectors = [TopKCollector(top) for _ in queries.keys]
    for batch in batches:
        for terms, data in zip(batch["terms"], batch["data"]):
            shard = IndexShard.from_bytes(data.as_py())
            term_ids = (
                pc.index_in(queries.vocabulary, terms.values)
                .fill_null(-1)
                .to_numpy()[queries.codes]
            )
            for collector, start, stop in zip(
                collectors, queries.offsets, queries.offsets[1:]
            ):
                matched = start + np.flatnonzero(term_ids[start:stop] >= 0)
                shard.search(term_ids[matched], queries.weights[matched], collector)
    doc_ids = [
        pa.array(collector.doc_ids, mask=collector.has_no_id)
        for collector in collectors
    ]
    yield pa.record_batch(
        {
            "query": pa.array(
                [
                    key
                    for key, collector in zip(queries.keys, collectors)
                    for _ in collector.scores
                ],
                pa.binary(),
            ),
            "doc_id": pa.concat_arrays(doc_ids),
            "score": np.concatenate([collector.scores for collector in collectors]),
        }
    )


def _select_top_k(
    candidates: DataFrame, top: int, *partition_cols: Column
) -> DataFrame:
    window = Window.partitionBy("query", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return candidates.withColumn("rank", row_number().over(window)).where(
        col("rank") <= top
    )
