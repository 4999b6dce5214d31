"""Liquidity provider incentives: points for time-weighted in-range liquidity, payouts and Merkle claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    lit,
    lpad,
    max_by,
    substring,
    unhex,
    unix_seconds,
)

from tidebook.analytics.exposure import seconds_in_range_after
from tidebook.config import ZERO_ADDRESS
from tidebook.functions.amounts import decimal_lit, floor_div
from tidebook.functions.digits import sum_digits, sum_products
from tidebook.functions.keccak import keccak256
from tidebook.functions.shares import share_of
from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.merkle import build_merkle_proofs
from tidebook.operators.ordered import (
    BY_SECOND,
    Order,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.session import materialize, write_scratch
from tidebook.sources.schemas import POOL_KEY, POSITION_KEY
from tidebook.sources.tables import Tables, head_time, with_block_time

# Order by the account's first 60 bits. Addresses are hashes, so they spread about evenly over the 65,536 range buckets.
_BY_ACCOUNT = Order("account_prefix", 44, ties=("account",))


def liquidity_points(tables: Tables) -> DataFrame:
    """Compute ``points`` (liquidity times seconds in range) per pool and ``account``, as multi-precision digits.

    Points accrue to the holder of the position's token at the time, falling back to the position's locker.
    """
    transitions = materialize(
        _stake_changes(tables).withColumn("now", unix_seconds(head_time(tables)))
    )
    stake_keys = [POOL_KEY, "account", "liquidity"]
    in_range_durations = (
        seconds_in_range_after(transitions, tables, stake_keys)
        .groupBy(*stake_keys)
        .agg(F.sum("seconds").alias("seconds"))
    )
    return sum_products(
        in_range_durations.where("seconds > 0"),
        [POOL_KEY, "account"],
        {"points": ("liquidity", "seconds")},
    )


def pool_payouts(points: DataFrame, budget: int) -> DataFrame:
    """Allocate each pool's ``budget`` to its accounts pro rata by points, rounding each ``amount`` down."""
    pool_totals = sum_digits(points, [POOL_KEY], ["points"]).withColumnRenamed(
        "points", "all_points"
    )
    amount = share_of(decimal_lit(budget), col("points"), col("all_points"))
    return lookup_join(points, pool_totals, [POOL_KEY]).select(
        POOL_KEY, "account", amount.alias("amount")
    )


def build_claims(payouts: DataFrame) -> DataFrame:
    """Build a claim and Merkle proof for each account with a positive payout, indexed in account order.

    A claim's ``leaf`` is the Keccak-256 hash of ``claim_index``, ``account`` and ``amount`` encoded as three 32-byte words.
    """
    account_totals = (
        payouts.groupBy("account")
        .agg(F.sum("amount").alias("amount"))
        .where("amount > 0")
    )
    prefixed = account_totals.withColumn(
        "account_prefix", expr("bigint(conv(substring(account, 3, 15), 16, 10))")
    )
    indexed = with_running_aggregates(
        prefixed, [], _BY_ACCOUNT, number=running_sum(lit(1))
    ).selectExpr("*", "number - 1 AS position")

    amount = col("amount")
    radix = decimal_lit(2**64)
    high_hex, low_hex = (
        conv(limb.cast("string"), 10, 16)
        for limb in (floor_div(amount, radix), amount % radix)
    )
    hex_fields = (
        (F.hex("position"), 64),
        (substring("account", 3, 40), 64),
        (high_hex, 48),
        (low_hex, 16),
    )
    leaf = keccak256(
        unhex(concat(*(lpad(digits, width, "0") for digits, width in hex_fields)))
    )
    leaves = write_scratch(
        indexed.select("account", "position", "amount", leaf.alias("leaf"))
    )
    return leaves.join(build_merkle_proofs(leaves), "position").selectExpr(
        *(
            "account",
            "position AS claim_index",
            "amount",
            "concat('0x', lower(hex(leaf))) AS leaf",
        ),
        "transform(proof, node -> concat('0x', lower(hex(node)))) AS proof",
        "concat('0x', lower(hex(root))) AS root",
    )


def _stake_changes(tables: Tables) -> DataFrame:
    """Return the times at which each (``liquidity``, ``account``) state of a position starts (``turn`` 1) or ends (-1)."""
    second = unix_seconds("block_time").alias("second")
    updates = with_block_time(tables["position_updates"], tables).select(
        *POSITION_KEY, second, "liquidity_delta"
    )
    transfers = (
        with_block_time(tables["position_transfers"], tables)
        .groupBy(col("emitter").alias("locker"), col("token_id").alias("salt"), second)
        .agg(max_by("to_address", "event_id").alias("holder"))
    )
    changes_by_second = materialize(
        union_all(
            updates,
            lookup_join(
                transfers, updates.select(*POSITION_KEY).distinct(), ["locker", "salt"]
            ),
        )
        .groupBy(*POSITION_KEY, "second")
        .agg(
            F.sum("liquidity_delta").alias("change"),
            F.max("holder").alias("new_holder"),
        )
    )
    liquidity = running_sum("change")
    holder = last_non_null("new_holder")
    state_aggregates = {
        "had": liquidity.before(),
        "was_with": holder.before(),
        "has": liquidity,
        "is_with": holder,
    }
    return (
        with_running_aggregates(
            changes_by_second, POSITION_KEY, BY_SECOND, **state_aggregates
        )
        .selectExpr(
            *POSITION_KEY,
            "second",
            "stack(2, -1, had, was_with, 1, has, is_with) AS (turn, liquidity, holder)",
        )
        .where("liquidity > 0")
        .selectExpr(
            "* EXCEPT (holder)",
            f"coalesce(nullif(holder, '{ZERO_ADDRESS}'), locker) AS account",
        )
    )
