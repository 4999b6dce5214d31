"""Quality rules: a table of thresholds that is compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tidebook.llm.columns import let, let_pair, coalesce_empty, expand_struct
from tidebook.llm.languages import STOP_WORDS


class QualityRule(NamedTuple):
    """A text fails if ``measure``, divided by ``per`` if there is one, is below ``least`` or above ``most``.

    A value on a bound passes, and so does a ratio whose divisor is 0.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)
DEFAULT_STOP_WORDS = frozenset(word for words in STOP_WORDS.values() for word in words)

_SYMBOLS = "#*$%&|<>"


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Add the measures of each whole text, ``failed_rules`` (their names, in the table's order) and ``kept``.

    Words are separated by ASCII white space, and lines by line feeds; only lines with a word count.

    ====================  ==========================================================================
    ``n_words``           words
    ``word_chars``        code points in words
    ``n_symbols``         the characters ``# * $ % & | < >``
    ``n_stop_words``      words that are in ``stop_words``, as they stand there or capitalised
    ``n_repeat_words``    words in any run of three that the text has twice or more
    ``n_lines``           lines
    ``n_dup_lines``       lines that equal an earlier one
    ``n_bullet_lines``    lines that begin with a bullet
    ``n_ellipsis_lines``  lines that end in an ellipsis
    ====================  ==========================================================================

    All measures of a null or empty text are 0. Each row is judged alone, and nothing is shuffled.
    """

    def judge(measures: Column) -> Column:
        names = array(
            *(when(_violates_rule(rule, measures), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = array_compact(names)
        return measures.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return expand_struct(
        documents, let(_compute_text_metrics(coalesce_empty("text"), stop_words), judge)
    )


def _violates_rule(rule: QualityRule, measures: Column) -> Column:
    value = (
        try_divide(measures[rule.measure], measures[rule.per])
        if rule.per
        else measures[rule.measure]
    )
    return (value < lit(rule.least)) | (value > lit(rule.most))


def _compute_text_metrics(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def measure(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: left(ltrim(line), lit(2)).rlike(r"^[-*•·]\s")
                )
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let_pair(words, lines, measure)


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Sorting the runs of three words brings equal ones together; the positions that these cover are counted."""

    def run_at(word: Column, place: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[place + 1], words[place + 2]).alias("run"),
            place.alias("place"),
        )

    def covered(runs: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            return (entry["run"] == get(runs, rank - 1)["run"]) | (
                entry["run"] == get(runs, rank + 1)["run"]
            )

        places = transform(
            F.filter(runs, has_twin)["place"],
            lambda place: array(place, place + 1, place + 2),
        )
        return size(array_distinct(flatten(places)))

    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(sort_array(transform(firsts, run_at)), covered)
