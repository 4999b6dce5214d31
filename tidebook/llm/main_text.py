"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Each page is tokenized into a stream of words, with markup tokens before each block. A suffix array over a host's
streams counts the distinct pages containing each passage. Blocks covered by repeated passages are boilerplate, and
the unique runs where the host's pages differ most are kept. A host too large for one task is split into groups of
pages, which build their own suffix arrays and exchange repeat counts (see ``passages``).

This does not require semantic markup, but repetition alone is not enough: a host may have only one page, comments
and adverts can be unique, and articles quote each other. Elements such as ``<nav>`` and names such as ``comments``
are therefore used as hints, and within the article body only text repeated on most of the host's pages is removed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    expr,
    greatest,
    lower,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tidebook.llm import tallies
from tidebook.llm.arrays import lengths_to_offsets, offsets_to_row_indices, slice_texts
from tidebook.llm.columns import map_texts, coalesce_empty
from tidebook.llm.html_blocks import (
    ARTICLE,
    DOUBTFUL,
    ENCLOSED,
    HEADING,
    MAIN,
    TITLE,
    UNMARKED,
    Block,
    parse_pages,
)
from tidebook.llm.passages import (
    Passages,
    list_passages,
    find_shared_passages,
    count_cross_group_sharing,
)
from tidebook.llm.suffix_array import count_sharing_streams
from tidebook.llm.words import (
    SPLIT_ON_WHITESPACE,
    hash_binaries,
    mix_hashes,
    split_words,
)
from tidebook.llm.workers import with_memory_cleanup
from tidebook.operators.joins import lookup_join, size_aware_lookup_join, union_all
from tidebook.session import write_scratch

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
# Number of tokens representing a block's markup, so that even a one-word block can form a long repeat.
_MARKUP_TOKENS = 3
# A repeat in the article body is template text if it occurs on more than this percentage of the host's pages. The
# page count is smoothed with two unseen pages, because a few articles may all quote the same paragraph.
_TEMPLATE_PERCENT, _UNSEEN_PAGES = 60, 2
# Trust the markup to locate the article only if it encloses at least this share of the page's unique text.
_MIN_ZONE_SHARE = 0.2
# Without such markup, a container is part of the article if it has at least this share of the top container's weight.
_MIN_PEER_SHARE = 0.5
# Weights are summed per host as fixed-point integers, so the total does not depend on summation order.
_UNITS_PER_CHAR = 2**16
# Reserved key, outside the 32-bit slot range, under which a host's groups count their distinct pages.
_STREAM_COUNT_KEY = 2**32
_PARSED_SCHEMA = "lines binary, layout binary"
_RESULT_SCHEMA = "text string, n_blocks long, n_repeated_blocks long"
# Row kinds for large hosts: a single page, the representative of a set of duplicates, or just a duplicate's id.
_PAGE, _MODEL, _COPY = range(3)

# A page's compressed ``lines`` and ``layout``.
PageVariant = tuple[bytes, bytes]


def extract_main_text(
    pages: DataFrame,
    *,
    min_repeat_tokens: int = 6,
    group_pages: int = 256,
    group_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_blocks`` and ``n_repeated_blocks`` for each page.

    Blocks are joined with newlines. A repeat spans at least ``min_repeat_tokens``. Large hosts are hash-partitioned
    into groups of about ``group_pages`` pages or ``group_bytes`` of markup. These settings only affect partitioning:
    repeats, pages and unique text are counted over the whole host. Each page is parsed once. Its visible text is
    shuffled once, as are the passage fingerprints of large hosts.

    Null, empty and textless pages yield an empty string. Duplicate pages count as one, so they keep their text.
    A page without a host is processed on its own. Malformed markup is parsed on a best-effort basis.
    """
    page_hash = xxhash64("page_id", "url", "html")
    hostname = lower(regexp_extract(coalesce_empty("url"), _HOST_PATTERN, 1))
    host = when(hostname != "", xxhash64(hostname)).otherwise(page_hash).alias("host")
    n_groups = ceil(
        greatest(F.count("*") / group_pages, F.sum(octet_length("html")) / group_bytes)
    )
    hosts = pages.select(host, "html").groupBy("host").agg(n_groups.alias("groups"))
    large_hosts = write_scratch(hosts.where("groups > 1"))

    keyed_pages = pages.select(struct("page_id", "url").alias("page"), "html", host)
    small_host_pages, large_host_pages = (
        size_aware_lookup_join(keyed_pages, large_hosts, ["host"], how)
        for how in ("left_anti", "inner")
    )
    page_ddl = f"page {keyed_pages.schema['page'].dataType.simpleString()}"
    texts = union_all(
        _extract_from_small_hosts(small_host_pages, page_ddl, min_repeat_tokens),
        _extract_from_large_hosts(large_host_pages, page_ddl, min_repeat_tokens),
    )
    return texts.select("page.*", "text", "n_blocks", "n_repeated_blocks")


def _extract_from_small_hosts(
    pages: DataFrame, page_ddl: str, min_repeat_tokens: int
) -> DataFrame:
    def extract(host_pages: pa.Table) -> pa.Table:
        variants = _load_distinct_variants(host_pages)
        page_counts = _TokenStreams(variants).sharing_pages(min_repeat_tokens)
        pages_by_variant = _build_pages(variants, page_counts)
        return pa.table(
            {"page": host_pages["page"]}
            | _build_result_columns(
                host_pages,
                pages_by_variant,
                _sum_unique_text_by_slot(pages_by_variant),
                len(page_counts),
            )
        )

    parsed = map_texts("html", lambda: _parse_and_serialize, _PARSED_SCHEMA).alias(
        "parsed"
    )
    by_host = (
        pages.select("page", "host", parsed)
        .select("page", "host", "parsed.*")
        .groupBy("host")
    )
    return by_host.applyInArrow(extract, f"{page_ddl}, {_RESULT_SCHEMA}")


def _extract_from_large_hosts(
    pages: DataFrame, page_ddl: str, min_repeat_tokens: int
) -> DataFrame:
    """Extract text in several passes that reuse one shuffle. Groups exchange only counts between passes."""

    def get_passages(group: pa.Table) -> Passages:
        streams = _TokenStreams(_load_distinct_variants(group))
        return list_passages(streams.hashes(), streams.offsets, min_repeat_tokens)

    def compute_stats(group: pa.Table, shared_passages: pa.Table) -> pa.Table:
        return _compute_group_stats(group, shared_passages, min_repeat_tokens)

    def extract_by_kind(kind: int) -> DataFrame:
        def extract(group: pa.Table, totals: pa.Table) -> pa.Table:
            return _extract_group_text(group, totals, kind)

        return groups_with_totals.applyInArrow(extract, f"{id_ddl}, {_RESULT_SCHEMA}")

    def select_duplicates(group: pa.Table) -> pa.Table:
        return group.filter(pc.equal(group["kind"], _COPY)).select(
            ["page", "host", "variant"]
        )

    # Pages with identical text hash to the same group, so per-group counts are additive. A row's kind depends on
    # its slice, so sort to keep the slices deterministic across task retries.
    id_ddl = f"{page_ddl}, host long, variant long"
    groups = (
        pages.select("page", "host", "groups", "html")
        .sortWithinPartitions(xxhash64("html"), "page")
        .mapInArrow(
            with_memory_cleanup(_parse_with_deduplication),
            f"{id_ddl}, groups long, {_PARSED_SCHEMA}, kind byte",
        )
        .withColumn(
            "group",
            expr(f"pmod(if(kind = {_COPY}, xxhash64(page), xxhash64(lines)), groups)"),
        )
        .repartition("host", "group")
        .groupBy("host", "group")
    )
    group_stats = groups.cogroup(
        find_shared_passages(groups, get_passages)
    ).applyInArrow(compute_stats, tallies.KEY_COUNTS_SCHEMA)
    groups_with_totals = groups.cogroup(
        tallies.exchange_key_counts(group_stats, min_groups=1)
    )
    duplicates = lookup_join(
        groups.applyInArrow(select_duplicates, id_ddl),
        extract_by_kind(_MODEL).drop("page"),
        ["host", "variant"],
    )
    return union_all(extract_by_kind(_PAGE), duplicates)


def _parse_and_serialize(pages: pa.Array) -> pa.Array:
    """Parse each page into blocks, compressing their text as ``lines`` and other fields as a ``layout`` matrix."""
    lines = []
    layouts = []
    compressor = zstandard.ZstdCompressor(level=3)
    encoded = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    for blocks in parse_pages(page.decode("utf-8-sig", "replace") for page in encoded):
        lines.append(
            compressor.compress("\n".join(block.text for block in blocks).encode())
        )
        layouts.append(
            compressor.compress(
                np.array([block[1:] for block in blocks], np.uint32).tobytes()
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(lines), pa.array(layouts)], ["lines", "layout"]
    )


def _parse_with_deduplication(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse pages and deduplicate their content per slice, so a heavily duplicated page does not skew its group."""
    for batch in batches:
        for batch_slice in slice_texts(batch["html"]):
            page, host, groups, html = batch[batch_slice].columns
            lines, layout = _parse_and_serialize(html).flatten()
            variant = (mix_hashes(hash_binaries(lines)) + hash_binaries(layout)).view(
                np.int64
            ) ^ host.to_numpy()
            _, first_indices, inverse, counts = np.unique(
                variant, return_index=True, return_inverse=True, return_counts=True
            )
            all_columns = {
                "page": page,
                "host": host,
                "variant": pa.array(variant),
                "groups": groups,
            }
            all_columns |= {"lines": lines, "layout": layout}
            for kind, row_indices, omitted_names in (
                (_PAGE, first_indices[counts == 1], ["variant"]),
                (_MODEL, first_indices[counts > 1], ["page"]),
                (_COPY, np.flatnonzero(counts[inverse] > 1), ["lines", "layout"]),
            ):
                columns = {
                    name: values.take(row_indices)
                    for name, values in all_columns.items()
                }
                null_columns = {
                    name: pa.nulls(len(row_indices), all_columns[name].type)
                    for name in omitted_names
                }
                yield pa.record_batch(
                    columns
                    | null_columns
                    | {"kind": np.full(len(row_indices), kind, np.int8)}
                )


def _deserialize_blocks(lines: bytes, layout: bytes) -> list[Block]:
    fields = np.frombuffer(zstandard.decompress(layout), np.uint32).reshape(
        -1, len(Block._fields) - 1
    )
    return list(
        map(Block, zstandard.decompress(lines).decode().split("\n"), *fields.T.tolist())
    )


def _get_row_variants(pages: pa.Table) -> list[PageVariant]:
    return list(
        zip(
            pages["lines"].drop_null().to_pylist(),
            pages["layout"].drop_null().to_pylist(),
        )
    )


def _load_distinct_variants(group: pa.Table) -> dict[PageVariant, list[Block]]:
    return {
        variant: _deserialize_blocks(*variant)
        for variant in sorted(set(_get_row_variants(group)))
    }


def _build_pages(
    variants: dict[PageVariant, list[Block]], page_counts: dict[bytes, list[int]]
) -> dict[PageVariant, _Page]:
    return {
        (lines, layout): _Page(blocks, page_counts[lines])
        for (lines, layout), blocks in variants.items()
    }


def _sum_unique_text_by_slot(pages: dict[PageVariant, _Page]) -> Counter[int]:
    totals: Counter[int] = Counter()
    for page in pages.values():
        totals.update(page.own_text_by_slot())
    return totals


def _compute_group_stats(
    group: pa.Table, shared_passages: pa.Table, min_repeat_tokens: int
) -> pa.Table:
    """Return a group's partial host totals, plus a passthrough bucket with each block's host-wide page count."""
    variants = _load_distinct_variants(group)
    page_counts = _TokenStreams(variants).sharing_pages(
        min_repeat_tokens, shared_passages
    )
    totals = {
        **_sum_unique_text_by_slot(_build_pages(variants, page_counts)),
        _STREAM_COUNT_KEY: len(page_counts),
    }
    keys, counts = np.array(sorted(totals.items()), np.uint64).T
    passthrough = tallies.build_passthrough_bucket(
        group, np.fromiter(chain.from_iterable(page_counts.values()), np.int64)
    )
    return pa.concat_tables(
        [
            tallies.bucket_key_counts(
                group, keys, counts, keys, _STREAM_COUNT_KEY.bit_length()
            ),
            passthrough,
        ]
    )


def _extract_group_text(
    group: pa.Table, exchange_results: pa.Table, kind: int
) -> pa.Table:
    """Extract text for a group's rows of one ``kind``, using the aggregated output of :func:`_compute_group_stats`."""
    rows, is_passthrough = (
        group.filter(pc.equal(group["kind"], kind)),
        exchange_results["bucket"].to_numpy() < 0,
    )
    if kind == _MODEL:
        rows = rows.take(np.unique(rows["variant"], return_index=True)[1])
    (keys, counts), (_, page_counts) = (
        tallies.read_exchange_results(exchange_results.filter(mask))
        for mask in (~is_passthrough, is_passthrough)
    )
    totals = dict(zip(keys.tolist(), counts.tolist()))
    page_count_iter = iter(page_counts.tolist())
    variants = _load_distinct_variants(group) if len(rows) else {}
    block_counts = {lines: len(blocks) for (lines, _), blocks in variants.items()}
    pages_by_variant = _build_pages(
        variants,
        {
            lines: list(islice(page_count_iter, n_blocks))
            for lines, n_blocks in block_counts.items()
        },
    )
    id_columns = {name: rows[name] for name in ("page", "host", "variant")}
    return pa.table(
        id_columns
        | _build_result_columns(
            rows, pages_by_variant, totals, totals[_STREAM_COUNT_KEY]
        )
    )


def _build_result_columns(
    rows: pa.Table,
    pages: dict[PageVariant, _Page],
    slot_weights: dict[int, int],
    n_streams: int,
) -> dict[str, pa.Array]:
    variants = _get_row_variants(rows)
    texts = {
        variant: pages[variant].main_text(slot_weights, n_streams)
        for variant in set(variants)
    }
    page_counts = [pages[variant].sharing for variant in variants]
    return {
        "text": pa.array([texts[variant] for variant in variants], pa.string()),
        "n_blocks": pa.array(map(len, page_counts), pa.int64()),
        "n_repeated_blocks": pa.array(
            [sum(count > 1 for count in counts) for counts in page_counts], pa.int64()
        ),
    }


class _TokenStreams:
    """Concatenated page token streams. Pages with identical text share one stream, even if their markup differs."""

    def __init__(self, variants: dict[PageVariant, list[Block]]) -> None:
        self._pages = {lines: page for (lines, _), page in variants.items()}
        blocks = [block for page in self._pages.values() for block in page]
        self._words = split_words(
            pa.array([block.text for block in blocks], pa.large_string()),
            SPLIT_ON_WHITESPACE,
        )
        self._slots = np.array([block.slot for block in blocks], np.int64)
        self._first_blocks = lengths_to_offsets(
            [len(page) for page in self._pages.values()]
        )
        self.offsets = lengths_to_offsets(self._words.counts + _MARKUP_TOKENS)[
            self._first_blocks
        ]

    def hashes(self) -> np.ndarray:
        """Return a hash of each token that is consistent across groups."""
        return self._with_markup(
            self._words.hashes(), mix_hashes(self._slots.astype(np.uint64))
        )

    def sharing_pages(
        self, min_repeat_tokens: int, shared_passages: pa.Table | None = None
    ) -> dict[bytes, list[int]]:
        """Count the pages that share more than half of each block's words. The result is keyed by page ``lines``.

        If the streams cover only part of a host, ``shared_passages`` holds the counts of passages found in other groups too.
        """
        words = self._words
        tokens = self._with_markup(
            words.codes.astype(np.int64), self._slots + len(words.vocabulary)
        )
        counts = count_sharing_streams(tokens, self.offsets, min_repeat_tokens)
        if shared_passages is not None:
            counts = np.maximum(
                counts,
                count_cross_group_sharing(
                    self.hashes(), self.offsets, min_repeat_tokens, shared_passages
                ),
            )
        counts = counts[tokens < len(words.vocabulary)]

        radix = counts.max(initial=0) + 1
        sorted_keys = np.sort(offsets_to_row_indices(words.offsets) * radix + counts)
        medians = (
            sorted_keys[words.offsets[:-1] + (words.counts - 1) // 2] % radix
        ).tolist()
        return {
            lines: medians[start:stop]
            for lines, (start, stop) in zip(self._pages, pairwise(self._first_blocks))
        }

    def _with_markup(self, words: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return np.insert(
            words,
            np.repeat(self._words.offsets[:-1], _MARKUP_TOKENS),
            np.repeat(slots, _MARKUP_TOKENS),
        )


class _ContainerStats(NamedTuple):
    """A container's total unique-text weight, the slot of its highest-weight block, and its block indices."""

    weight: float
    slot: int
    members: list[int]


class _Page:
    """A page's blocks and the number of pages sharing each one. Blocks are referenced by index."""

    def __init__(self, blocks: list[Block], page_counts: list[int]) -> None:
        self._blocks, self.sharing = blocks, page_counts
        # A block's unique-text weight is its non-link length divided by the number of pages that share it.
        self._own = [
            (len(block.text) - block.link_chars) / count
            for block, count in zip(blocks, page_counts)
        ]
        zone, self._region = self._likeliest_zone()
        self._divisions = self._list_divisions() if zone == UNMARKED else []

    def own_text_by_slot(self) -> dict[int, int]:
        """Return the unique-text weight per slot, taking the maximum when containers (e.g. comments) share a slot."""
        return {
            container.slot: round(container.weight * _UNITS_PER_CHAR)
            for container in sorted(self._divisions)
        }

    def main_text(self, slot_weights: dict[int, int], n_streams: int) -> str:
        candidates = body = self._region
        if self._divisions:
            top_container = max(
                self._divisions,
                key=lambda container: (slot_weights[container.slot], container),
            )
            min_weight = _MIN_PEER_SHARE * slot_weights[top_container.slot]
            peers = [
                i
                for container in self._divisions
                if slot_weights[container.slot] >= min_weight
                for i in container.members
            ]
            body, candidates = top_container.members, self._run_around(
                top_container.members, peers
            )
        template = {
            i
            for i in body
            if 100 * self.sharing[i] > _TEMPLATE_PERCENT * (n_streams + _UNSEEN_PAGES)
        }
        # If most of the article appears on most pages, treat them as versions of one article, not as a template.
        if 2 * self._length(template) >= self._length(body):
            template = set()
        trusted = (
            i for i in body if i not in template and self._blocks[i].marks != DOUBTFUL
        )
        retained = {i for i in trusted if self.sharing[i] == 1 or self._is_prose(i)}
        return "\n".join(
            self._blocks[i].text
            for i in candidates
            if i in retained or self._is_unique_prose(i)
        )

    def _likeliest_zone(self) -> tuple[int, list[int]]:
        """Return the narrowest markup zone that plausibly contains the article, and its block indices."""
        zones = (ARTICLE, MAIN, UNMARKED)
        regions = {
            zone: [i for i, block in enumerate(self._blocks) if block.zone >= zone]
            for zone in zones
        }
        enclosed = [i for i, block in enumerate(self._blocks) if block.zone == ENCLOSED]
        if (
            enclosed
            and not regions[MAIN]
            and not any(map(self._is_unique_prose, regions[UNMARKED]))
        ):
            return ENCLOSED, enclosed
        min_weight = _MIN_ZONE_SHARE * self._weight(regions[UNMARKED])
        candidates = (
            (zone, region)
            for zone, region in regions.items()
            if region and self._weight(region) >= min_weight
        )
        return next(candidates, (UNMARKED, []))

    def _list_divisions(self) -> list[_ContainerStats]:
        """Return candidate containers for the article body, skipping those that precede the title unless all do."""
        title_index = next(
            (i for i in self._region if self._blocks[i].marks & TITLE), -1
        )
        containers = defaultdict(list)
        for i in self._region:
            if self._own[i]:
                containers[self._blocks[i].container].append(i)
        candidates = [
            members for members in containers.values() if members[-1] > title_index
        ] or containers.values()
        return [
            _ContainerStats(
                self._weight(members),
                self._blocks[max(members, key=self._own.__getitem__)].slot,
                members,
            )
            for members in candidates
        ]

    def _run_around(self, body: list[int], peers: list[int]) -> list[int]:
        """Expand the body to cover its nested blocks and the outermost unique blocks that are peers or share its
        markup. Unique blocks immediately before that range are included too, but none before the headline.
        """
        blocks = self._blocks
        slots = {self._blocks[i].slot for i in body}
        related = chain(peers, (i for i in self._region if blocks[i].slot in slots))
        anchors = [*body, *filter(self._is_unique_prose, related)]
        first, last = min(anchors), max(anchors)
        while (
            first
            and blocks[first - 1].zone >= UNMARKED
            and self._is_unique_prose(first - 1)
        ):
            first -= 1
        headline = max(
            (
                i
                for i in self._region
                if i <= body[0] and blocks[i].marks & (HEADING | TITLE)
            ),
            default=0,
        )
        end = body[-1]
        while (
            end + 1 < len(blocks)
            and blocks[end + 1].shared_depth >= blocks[body[0]].depth
        ):
            end += 1
        return [i for i in self._region if max(first, headline) <= i <= max(last, end)]

    def _is_prose(self, index: int) -> bool:
        return 2 * self._blocks[index].link_chars < len(self._blocks[index].text)

    def _is_unique_prose(self, index: int) -> bool:
        return self.sharing[index] == 1 and self._is_prose(index)

    def _weight(self, indices: Iterable[int]) -> float:
        return sum(self._own[i] for i in indices)

    def _length(self, indices: Iterable[int]) -> int:
        return sum(len(self._blocks[i].text) for i in indices)
