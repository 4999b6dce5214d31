"""Integers wider than 38 digits, computed in limbs and returned as strings of decimal digits.

A limb is nine decimal digits held in a ``bigint``, least significant limb first. The work is laid
out as a few successive projections of machine-integer arithmetic, so it stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, length, lit, right, when

from tidebook.functions.amounts import decimal_lit
from tidebook.functions.binary import sql_let
from tidebook.sources.schemas import AMOUNT_TYPE

_LIMB_DIGITS = 9
_BASE = 10**_LIMB_DIGITS
_AMOUNT_LIMBS = 5
# Enough for 256 bits.
_WIDE_LIMBS = 9

# Seven hex digits times a limb leaves room in a bigint to add thirty such products.
_HEX_WORD = 7

# Counters are split here to be subtracted; both halves can then be summed as decimals.
_LOW_DIGITS = 25


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def _limbs_to_digits_sql(limbs: Sequence[str]) -> str:
    """SQL for the digits of a number whose limbs may still be oversized."""
    carried = [limbs[0]]
    for limb in limbs[1:]:
        carried.append(f"({limb} + {carried[-1]} div {_BASE})")
    # The last digit is kept apart, so that trimming leading zeros leaves one for the number zero.
    groups = [
        f"lpad(string({limb} % {_BASE}), {_LIMB_DIGITS}, '0')"
        for limb in reversed(carried[1:-1])
    ]
    tens = f"lpad(string({limbs[0]} % {_BASE} div 10), {_LIMB_DIGITS - 1}, '0')"
    leading = ", ".join(
        [f"string({carried[-1]})", *groups, tens]
        if len(limbs) > 1
        else [f"string({limbs[0]} div 10)"]
    )
    return f"concat(trim(LEADING '0' FROM concat({leading})), string({limbs[0]} % 10))"


def hex_to_digits(
    rows: DataFrame, column: str, hex_length: int, signed: bool = False
) -> DataFrame:
    """Replace a column of ``hex_length`` bare hex digits by the same number in decimal digits.

    A ``signed`` number is in two's complement: if it is negative, its size is one more than its inverted bits.
    """
    words, limbs, digits = _build_hex_conversion_sql(column, hex_length, signed)
    others = [name for name in rows.columns if name != column]
    return (
        rows.selectExpr(*rows.columns, *_alias_expressions(words))
        .selectExpr(*rows.columns, *_alias_expressions(limbs))
        .selectExpr(*others, f"{digits} AS {column}")
    )


def hex_to_digits_sql(text: str, hex_length: int, signed: bool = False) -> str:
    """:func:`hex_to_digits` as one SQL expression, which is slower but also works within an array."""
    words, limbs, digits = _build_hex_conversion_sql(
        "bare", hex_length, signed, scope="known."
    )
    for step in (limbs, words):
        digits = sql_let(
            "known", f"struct({', '.join(_alias_expressions(step))})", digits
        )
    return sql_let("bare", text, digits)


def _build_hex_conversion_sql(
    text: str, hex_length: int, signed: bool, scope: str = ""
) -> tuple[dict, dict, str]:
    """SQL for the words, the limbs and the digits of a hex number. Each step finds the one before in ``scope``."""
    words = {}
    is_negative = f"substring({text}, 1, 1) >= '8'"
    for place, end in enumerate(range(hex_length, 0, -_HEX_WORD)):
        start = max(end - _HEX_WORD, 0)
        word = f"bigint(conv(substring({text}, {start + 1}, {end - start}), 16, 10))"
        inverted = f"{16 ** (end - start) - (place > 0)} - {word}"
        words[f"_word{place}"] = (
            f"IF({is_negative}, {inverted}, {word})" if signed else word
        )
    weights = {
        scope + word: 16 ** (_HEX_WORD * place) for place, word in enumerate(words)
    }
    limbs = {}
    while any(weights.values()):
        limbs[f"_limb{len(limbs)}"] = " + ".join(
            f"{word} * {left % _BASE}" for word, left in weights.items() if left
        )
        weights = {word: left // _BASE for word, left in weights.items()}
    digits = _limbs_to_digits_sql([scope + limb for limb in limbs])
    return (
        words,
        limbs,
        f"concat(IF({is_negative}, '-', ''), {digits})" if signed else digits,
    )


def sum_products(
    rows: DataFrame,
    by: Sequence[str],
    products: Mapping[str, tuple[str, str]],
    plain_sums: Sequence[str] = (),
) -> DataFrame:
    """Per group, the exact sum of ``|a * b|`` as digits for each named pair of amount columns.

    The places of a long multiplication are summed separately, so the aggregation combines on the
    map side, and carries are resolved once per group. A group may have up to a billion rows.
    ``plain_sums`` are summed in the ordinary way alongside.
    """
    factors = sorted({factor for pair in products.values() for factor in pair})
    width = _AMOUNT_LIMBS * _LIMB_DIGITS
    places = range(2 * _AMOUNT_LIMBS - 1)
    texts = {
        factor: f"lpad(trim(LEADING '-' FROM string({factor})), {width}, '0')"
        for factor in factors
    }
    limbs = {
        f"{factor}_{i}": f"bigint(substring({factor}, {width - _LIMB_DIGITS * (i + 1) + 1}, {_LIMB_DIGITS}))"
        for factor in factors
        for i in range(_AMOUNT_LIMBS)
    }
    multiplied = {
        f"{name}_{place}": " + ".join(
            f"{a}_{i} * {b}_{place - i}"
            for i in range(_AMOUNT_LIMBS)
            if 0 <= place - i < _AMOUNT_LIMBS
        )
        for name, (a, b) in products.items()
        for place in places
    }
    # Each place hands its upper digits to the next, which makes it small enough to be summed.
    sums = {
        f"{name}_{place}": f"sum({name}_{place} % {_BASE}{f' + {name}_{place - 1} div {_BASE}' if place else ''})"
        for name in products
        for place in places
    }
    totals = {
        name: _limbs_to_digits_sql([f"{name}_{place}" for place in places])
        for name in products
    }
    return (
        rows.selectExpr(*by, *plain_sums, *_alias_expressions(texts))
        .selectExpr(*by, *plain_sums, *_alias_expressions(limbs))
        .selectExpr(*by, *plain_sums, *_alias_expressions(multiplied))
        .groupBy(*by)
        .agg(
            *map(expr, _alias_expressions(sums)),
            *(F.sum(name).alias(name) for name in plain_sums),
        )
        .selectExpr(*by, *_alias_expressions(totals), *plain_sums)
    )


def sum_digits(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    plain_sums: Sequence[str] = (),
) -> DataFrame:
    """Per group, the exact sums of columns of up to 81 digits, which may have a minus. Null counts as zero."""
    places = range(_WIDE_LIMBS)

    def limb(name: str, place: int) -> str:
        padded = (
            f"lpad(trim(LEADING '-' FROM {name}), {_WIDE_LIMBS * _LIMB_DIGITS}, '0')"
        )
        size = f"bigint(substring({padded}, {-_LIMB_DIGITS * (place + 1)}, {_LIMB_DIGITS}))"
        return f"coalesce(sum(IF(startswith({name}, '-'), -1, 1) * {size}), 0)"

    def carried(name: str, sign: int) -> str:
        """The digits of ``sign`` times the sum; the ``carry`` that is left over is -1 if that is negative."""
        total = f"(so_far.carry + {sign} * limb)"
        return f"""aggregate(concat({name}, array(0L, 0L)), struct(0L AS carry, '' AS digits), (so_far, limb) -> struct(
            ({total} - pmod({total}, {_BASE})) div {_BASE} AS carry,
            concat(lpad(string(pmod({total}, {_BASE})), {_LIMB_DIGITS}, '0'), so_far.digits) AS digits))"""

    def signed(name: str) -> str:
        padded = f"IF({carried(name, 1)}.carry < 0, '-' || {carried(name, -1)}.digits, {carried(name, 1)}.digits)"
        return f"regexp_replace({padded}, '^(-?)0+(?=.)', '$1')"

    limbs = {
        name: f"array({', '.join(limb(name, place) for place in places)})"
        for name in columns
    }
    return (
        rows.groupBy(*by)
        .agg(
            *map(expr, _alias_expressions(limbs)),
            *(F.sum(name).alias(name) for name in plain_sums),
        )
        .selectExpr(
            *by,
            *_alias_expressions({name: signed(name) for name in columns}),
            *plain_sums,
        )
    )


def split_digits(digits: Column) -> tuple[Column, Column]:
    """A counter of up to 50 digits as two decimals, ``(high, low)``, that can be subtracted and summed exactly."""
    high = F.left(digits, length(digits) - _LOW_DIGITS)
    return concat(lit("0"), high).cast(AMOUNT_TYPE), right(
        digits, lit(_LOW_DIGITS)
    ).cast(AMOUNT_TYPE)


def join_as_double(high: Column, low: Column) -> Column:
    """The inverse of :func:`split_digits`, rounded only after halves of opposite sign have cancelled."""
    fits = high.between(-(10**12), 10**12)
    rounded = high.cast("double") * 10.0**_LOW_DIGITS + low.cast("double")
    return when(
        fits, (high * decimal_lit(10**_LOW_DIGITS) + low).cast("double")
    ).otherwise(rounded)
