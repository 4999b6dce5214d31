"""Test exact arithmetic against Python integers, including at the 38-digit precision limit."""

import math
from fractions import Fraction
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from tests.support.rows import group, collect_rows
from tidebook.functions.amounts import (
    compute_fee,
    compute_fee_from_net,
    abs_amount,
    negate,
)
from tidebook.functions.digits import (
    hex_to_digits,
    join_as_double,
    split_digits,
    sum_products,
)

ONE = 2**64
DECIMAL_LIMIT = 10**38
BOUNDARY_AMOUNTS = [
    0,
    1,
    2,
    2**32 - 1,
    2**63 - 1,
    2**63,
    2**63 + 1,
    ONE - 1,
    ONE,
    ONE + 1,
    3 * 2**63,
    10**36 + 1,
    DECIMAL_LIMIT - 1,
]
FEES = [0, 1, 2**32, ONE // 100, 2**63 - 1, 2**63, 2**63 + 1, ONE - 2**40, ONE - 1]


def create_amounts_df(spark, **columns):
    arrays = {
        name: pa.array(values, pa.decimal128(20 if name == "fee" else 38, 0))
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def random_amount(rng: Random) -> int:
    return rng.choice([1, -1]) * rng.randrange(10 ** rng.randint(1, 38))


def amount_and_fee_pairs() -> list[tuple[int, int]]:
    rng = Random(0)
    edge_cases = [
        (sign * amount, fee)
        for sign, amount, fee in product((1, -1), BOUNDARY_AMOUNTS, FEES)
    ]
    return edge_cases + [
        (random_amount(rng), rng.getrandbits(rng.randint(1, 64))) for _ in range(5000)
    ]


def test_input_fee_rounds_down(spark):
    amounts, fees = zip(*amount_and_fee_pairs())
    df = create_amounts_df(spark, amount=amounts, fee=fees).withColumn(
        "taken", compute_fee(col("amount"), col("fee"))
    )
    assert [
        row for row in collect_rows(df) if row.taken != row.amount * row.fee // ONE
    ] == []


def test_withdrawal_fee_rounds_up(spark):
    def compute_expected_fee(amount: int, fee: int) -> int:
        return math.ceil(Fraction(amount * ONE, ONE - fee)) - amount

    amounts, fees = zip(
        *(
            pair
            for pair in amount_and_fee_pairs()
            if abs(compute_expected_fee(*pair)) < DECIMAL_LIMIT
        )
    )
    df = create_amounts_df(spark, amount=amounts, fee=fees).withColumn(
        "taken", compute_fee_from_net(col("amount"), col("fee"))
    )
    assert [
        row
        for row in collect_rows(df)
        if row.taken != compute_expected_fee(row.amount, row.fee)
    ] == []


def test_decimal_overflow_raises(spark):
    overflow_df = create_amounts_df(
        spark, amount=[DECIMAL_LIMIT - 1], fee=[ONE - 2**60]
    )
    with pytest.raises(ArithmeticException):
        overflow_df.select(compute_fee_from_net(col("amount"), col("fee"))).collect()


def test_negate_and_abs_preserve_precision(spark):
    value = -72262139059847474607160261531856240671
    row = (
        create_amounts_df(spark, amount=[value])
        .select(negate(col("amount")), abs_amount(col("amount")))
        .first()
    )
    assert list(map(int, row)) == [-value, -value]


@pytest.mark.parametrize("length", [1, 7, 8, 40, 48, 64])
def test_converts_hex_to_decimal_string(spark, length):
    rng = Random(length)
    values = [0, 1, 16**length - 1, *(10**power % 16**length for power in range(78))]
    values += [rng.getrandbits(rng.randint(1, 4 * length)) for _ in range(500)]
    hex_table = pa.table(
        {"value": [*(f"{value:0{length}x}" for value in values), None]}
    )
    result_df = hex_to_digits(spark.createDataFrame(hex_table), "value", length)
    assert [row.value for row in result_df.collect()] == [*map(str, values), None]

    signed_values = (value - 16**length * (2 * value >= 16**length) for value in values)
    result_df = hex_to_digits(
        spark.createDataFrame(hex_table), "value", length, signed=True
    )
    assert [row.value for row in result_df.collect()] == [
        *map(str, signed_values),
        None,
    ]


def test_sum_products_is_exact_at_any_magnitude(spark):
    rng = Random(1)
    left = [DECIMAL_LIMIT - 1] * 200 + [0] + [random_amount(rng) for _ in range(2000)]
    right = [1 - DECIMAL_LIMIT] * 200 + [5] + [random_amount(rng) for _ in range(2000)]
    df = create_amounts_df(
        spark,
        key=[0] * 200 + [1] + [rng.randrange(2, 500) for _ in range(2000)],
        a=left,
        b=right,
    )
    sums = collect_rows(
        sum_products(df, ["key"], {"mixed": ("a", "b"), "squares": ("b", "b")})
    )
    assert {row.key: (row.mixed, row.squares) for row in sums} == {
        key: (
            str(sum(abs(row.a * row.b) for row in group_rows)),
            str(sum(row.b**2 for row in group_rows)),
        )
        for key, group_rows in group(collect_rows(df), "key").items()
    }


def test_preserves_small_differences_between_large_counters(spark):
    pairs = [
        (10**48, 10**48 - 1),
        (10**25, 10**25 - 3),
        (7, 0),
        (0, 2**160 - 1),
        (2**160 - 1, 2**160 - 1),
    ]
    counters_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": str(a), "b": str(b)} for a, b in pairs])
    )
    (high_a, low_a), (high_b, low_b) = split_digits(col("a")), split_digits(col("b"))
    differences = counters_df.select(
        join_as_double(high_a - high_b, low_a - low_b)
    ).collect()
    assert [row[0] for row in differences] == pytest.approx(
        [float(a - b) for a, b in pairs], rel=1e-15
    )
