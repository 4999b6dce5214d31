"""Mentions of identifiers in a text, in built-in functions: certain ones, and candidates that need a context.

The patterns are possessive and begin only where a run of their characters begins. They match what their plain
forms match, but take linear time and no stack on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tidebook.llm.columns import let
from tidebook.llm.languages import STOP_WORDS
from tidebook.llm.spans import filter_overlapping_spans, find_matches


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(character: Column, place: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


class _Detector(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": _Detector(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    "card": _Detector(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _Detector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = tuple(_DETECTORS)

_AT_PATTERN = r"(?:@| ?[\[(]at[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
# An address, however it is disguised; a code with a digit or an underscore; or a number with any separators.
_CANDIDATE_DETECTOR = _Detector(
    rf"(?<![\w.%+:-])(?:[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)*+"
    r"|(?=[A-Za-z.:-]*+[0-9_])(?=[0-9.-]*+[A-Za-z_:])\w++(?:(?:[.-]|::?)\w++)*+"
    r"|[+(]?[0-9](?:(?:[ ./-]| ?\(|\) ?)?[0-9])++)",
    lambda value: length(value) >= 7,
)
# Nothing above matches in a text without one of these characters.
_PREFILTER_PATTERN = r"[0-9@_\[(]"

_CONTEXT_CHARS = 48
_CONTEXT_WORD_PATTERN = r"\p{L}+[^\p{L}\p{N}\n]{0,3}"
_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words})


def extract_mentions(text: Column) -> Column:
    """The mentions in a text, sorted by ``start`` and then in the order of ``KINDS``.

    ``kind`` is null for a candidate, which never overlaps another mention. ``instance`` is a hash of the value,
    ``form`` says roughly what it looks like, and ``patterns`` are the words before and after it.
    """

    def detect(rank: int, kind: str | None, detector: _Detector) -> Column:
        def describe(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(kind).cast("string").alias("kind"),
                hash_normalized_value(match["value"]).alias("instance"),
                classify_format(match["value"]).alias("form"),
                _extract_context_patterns(match["before"], match["after"]).alias(
                    "patterns"
                ),
            )

        found = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        return transform(found, describe)

    detectors = enumerate([*_DETECTORS.items(), (None, _CANDIDATE_DETECTOR)])
    found = sort_array(
        concat(*(detect(rank, kind, detector) for rank, (kind, detector) in detectors))
    )
    sifted = let(
        found,
        lambda spans: filter_overlapping_spans(
            spans, lambda span: span["kind"].isNotNull()
        ),
    )
    return when(text.rlike(_PREFILTER_PATTERN), sifted).otherwise(array())


def hash_normalized_value(value: Column) -> Column:
    """A hash that is the same however the value is grouped, capitalised or disguised."""
    plain = regexp_replace(
        regexp_replace(lower(value), _AT_PATTERN, "@"), _DOT_PATTERN, "."
    )
    return xxhash64(translate(plain, " ()/+-", ""))


def classify_format(value: Column) -> Column:
    return (
        when(value.rlike(_AT_PATTERN), "address")
        .when(value.rlike("[A-Za-z_]"), "code")
        .otherwise("number")
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """One or two words on either side, with ``_`` for the mention. Stop words alone say nothing and are left out."""
    left = F.right(before, lit(_CONTEXT_CHARS))
    right = F.left(after, lit(_CONTEXT_CHARS))
    patterns = []
    for words in (1, 2):
        patterns.append(
            concat(
                regexp_extract(
                    left, rf"(?:(?<!\p{{L}}){_CONTEXT_WORD_PATTERN}){{{words}}}\z", 0
                ),
                lit("_"),
            )
        )
        patterns.append(
            concat(
                lit("_"),
                regexp_extract(right, rf"\A(?:[ ,)]{{1,3}}\p{{L}}+){{{words}}}", 0),
            )
        )

    def says_something(pattern: Column) -> Column:
        return exists(
            regexp_extract_all(pattern, lit(r"\p{L}+"), 0),
            lambda word: ~word.isin(_STOP_WORDS),
        )

    return F.filter(
        transform(array(*patterns), lambda pattern: lower(pattern)), says_something
    )
