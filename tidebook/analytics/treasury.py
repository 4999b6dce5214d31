"""Protocol fee accruals, withdrawals and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.functions.amounts import compute_fee_parts_from_net
from tidebook.functions.digits import sum_digits, sum_products
from tidebook.functions.sides import explode_sides
from tidebook.operators.joins import union_all


def fee_balances(updates: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Compute each token's ``accrued`` revenue, ``withdrawn`` fees and ``balance`` as exact integer strings.

    ``updates`` contains position updates enriched with their pool's tokens and fee. A negative balance means that
    withdrawals exceed the revenue accrued from the known updates.
    """
    fee_multiplier, remainder = compute_fee_parts_from_net(0 - col("delta"), col("fee"))
    accruals = sum_products(
        updates.select("fee", explode_sides("token", "delta"))
        .where("delta < 0 AND fee != 0")
        .select(
            "token", "fee", fee_multiplier.alias("multiple"), remainder.alias("rest")
        ),
        by=["token"],
        products={"bulk": ("multiple", "fee")},
        plain_sums=["rest"],
    ).selectExpr("token", "explode(array(bulk, string(rest))) AS accrued")
    balance_entries = union_all(
        accruals.selectExpr(
            "token", "accrued", "accrued AS balance", "0 AS withdrawal_count"
        ),
        withdrawals.selectExpr(
            "token",
            "amount AS withdrawn",
            "'-' || amount AS balance",
            "1 AS withdrawal_count",
        ),
    )
    return sum_digits(
        balance_entries,
        ["token"],
        ["accrued", "withdrawn", "balance"],
        plain_sums=["withdrawal_count"],
    )
