"""Spans of a text in built-in functions: arrays of structs with ``start`` and ``end``.

Positions count code points from 0, and ends are exclusive. No step compares every span with every other,
or walks the text once for each, so a text may have very many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tidebook.llm.columns import let, let_pair

_PREFIX_SUM_BLOCK_SIZE = 128


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap: ``start``, ``end``, ``value``, and the text ``before`` and ``after``.

    These two reach to the neighbouring matches. The pattern must not match the empty string.
    """

    def place(values: Column, gaps: Column) -> Column:
        def describe(end: Column, index: Column) -> Column:
            return struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        advances = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(let(advances, _compute_prefix_sums), describe)

    def place_any(values: Column) -> Column:
        return let_pair(values, when(size(values) > 0, split(text, pattern)), place)

    return let(regexp_extract_all(text, lit(pattern), 0), place_any)


def filter_overlapping_spans(
    spans: Column, is_firm: Callable[[Column], Column]
) -> Column:
    """Of spans that are sorted by start, the firm ones and those that overlap no other."""

    def sift(ends: Column) -> Column:
        def stands_alone(span: Column, index: Column) -> Column:
            return _is_group_start(spans, ends, index) & _is_group_start(
                spans, ends, index + 1
            )

        return F.filter(
            spans, lambda span, index: is_firm(span) | stands_alone(span, index)
        )

    return let(sort_array(spans["end"]), sift)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans that are sorted by start. Those that overlap are replaced together, as their first one is."""

    def rebuild(wide: Column, ends: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The byte order mark is consumed by decoding, and so protects one that is part of the text.
            piece = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(wide, 4 * start + 1, 4 * (end - start)),
            )
            return decode(piece, "UTF-32")

        def up_to(span: Column, index: Column) -> Column:
            kept = between(coalesce(get(ends, index - 1), lit(0)), span["start"])
            return when(
                _is_group_start(spans, ends, index), concat(kept, replacement(span))
            )

        return concat_ws(
            "", transform(spans, up_to), between(element_at(ends, -1), length(text))
        )

    # In UTF-32 a position is found without reading all that stands before it.
    rebuilt = let_pair(encode(text, "UTF-32"), sort_array(spans["end"]), rebuild)
    return when(size(spans) > 0, rebuilt).otherwise(text)


def _is_group_start(spans: Column, sorted_ends: Column, index: Column) -> Column:
    """Whether all spans before ``index`` have ended where that one starts. True at either end of the array."""
    return coalesce(
        get(sorted_ends, index - 1) <= get(spans, index)["start"], lit(True)
    )


def _compute_prefix_sums(numbers: Column) -> Column:
    """Appending to an array copies it, so the totals are built in blocks, each from the total before it."""

    def accumulate(values: Column, first: Column) -> Column:
        seed = array(first).cast("array<int>")
        return aggregate(
            values,
            seed,
            lambda totals, value: array_append(totals, element_at(totals, -1) + value),
        )

    def block(number: Column) -> Column:
        return transform(
            sequence(
                number * _PREFIX_SUM_BLOCK_SIZE,
                least((number + 1) * _PREFIX_SUM_BLOCK_SIZE, size(numbers)) - 1,
            ),
            lambda at: numbers[at],
        )

    blocks = sequence(
        lit(0), floor((size(numbers) - 1) / _PREFIX_SUM_BLOCK_SIZE).cast("int")
    )
    sums = transform(
        blocks,
        lambda number: aggregate(
            block(number), lit(0), lambda total, value: total + value
        ),
    )
    totals = let(
        accumulate(sums, lit(0)),
        lambda bases: transform(
            blocks,
            lambda number: F.slice(
                accumulate(block(number), bases[number]), 2, _PREFIX_SUM_BLOCK_SIZE
            ),
        ),
    )
    return when(size(numbers) > 0, flatten(totals)).otherwise(numbers)
