"""Publish an incentive drop: claims with their proofs, plus the Merkle root and total used to fund the contract."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidebook.analytics.incentives import build_claims, liquidity_points, pool_payouts
from tidebook.functions.amounts import decimal_lit
from tidebook.plans.validation import IntegrityError
from tidebook.sources.schemas import POOL_KEY
from tidebook.sources.store import Transaction
from tidebook.sources.tables import Tables

# One token with 18 decimals, in base units.
DEFAULT_BUDGET = 10**18


def publish_drop(
    tx: Transaction, history: Tables, budget: int = DEFAULT_BUDGET
) -> None:
    """Overwrite ``drop_claims`` and ``drop_funding`` with a drop that distributes ``budget`` per pool."""
    points = tx.set_aside("liquidity_points", liquidity_points(history))
    payouts = tx.set_aside("pool_payouts", pool_payouts(points, budget))
    pool_totals = payouts.groupBy(POOL_KEY).agg(F.sum("amount").alias("paid"))
    if over_budget := pool_totals.where(col("paid") > decimal_lit(budget)).first():
        raise IntegrityError(
            f"pool {over_budget[POOL_KEY]} would pay {over_budget.paid} out of a budget of {budget}"
        )

    tx.replace("drop_claims", build_claims(payouts))
    aggregates = F.sum("amount").alias("total"), count("*").alias("claim_count")
    tx.replace("drop_funding", tx["drop_claims"].groupBy("root").agg(*aggregates))
