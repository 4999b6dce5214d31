"""Data quality audits: the event timeline, key integrity checks, and reconciliations that detect missing events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    row_number,
    when,
)

from tidebook.config import ZERO_ADDRESS
from tidebook.functions.amounts import abs_amount, coalesce_zero
from tidebook.functions.sides import SIDES
from tidebook.operators.joins import union_all
from tidebook.operators.ordered import (
    BY_BLOCK,
    BY_EVENT,
    BY_SECOND,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.operators.ranges import compute_running_bound_sums
from tidebook.sources.schemas import POOL_KEY, POSITION_KEY, POSITION_TOKEN_KEY
from tidebook.sources.tables import (
    Tables,
    union_event_keys,
    list_fact_tables,
    with_block_time,
)


def event_timeline(tables: Tables) -> DataFrame:
    """Return the events of all available fact tables with their block time and position within the transaction."""
    transaction_window = Window.partitionBy("transaction_hash")
    return with_block_time(
        union_event_keys(tables, list_fact_tables(tables)), tables
    ).select(
        "event_id",
        "table_name",
        "block_number",
        "block_time",
        "transaction_index",
        "event_index",
        "transaction_hash",
        "emitter",
        count("*").over(transaction_window).alias("transaction_events"),
        row_number()
        .over(transaction_window.orderBy("event_id"))
        .cast("bigint")
        .alias("place_in_transaction"),
    )


def _summarize_check(
    check_name: str, df: DataFrame, is_violation: Column | str, weight: str = "1L"
) -> DataFrame:
    """Return one audit row with the weighted counts of checked rows and violations in ``df``."""
    violation_weight = when(
        expr(is_violation) if isinstance(is_violation, str) else is_violation,
        expr(weight),
    )
    return df.agg(
        lit(check_name).alias("check_name"),
        coalesce_zero(F.sum(expr(weight))).alias("checked"),
        coalesce_zero(F.sum(violation_weight)).alias("violations"),
    )


def key_checks(tables: Tables) -> DataFrame:
    """Check that event ids are unique and all referenced blocks and pools exist. A valid store always passes."""
    events_df = union_event_keys(tables, list_fact_tables(tables))

    def check_foreign_key(check_name: str, key: str, parent_table: str) -> DataFrame:
        key_counts_df = events_df.where(isnotnull(key)).groupBy(key).count()
        parent_keys_df = (
            tables[parent_table].select(key, lit(True).alias("present")).distinct()
        )
        return _summarize_check(
            check_name,
            key_counts_df.join(parent_keys_df, key, "left"),
            "present IS NULL",
            weight="count",
        )

    return union_all(
        _summarize_check(
            "duplicate_event_id",
            events_df.groupBy("event_id").count(),
            "count > 1",
            weight="count",
        ),
        check_foreign_key("missing_block", "block_number", "blocks"),
        check_foreign_key("missing_pool", POOL_KEY, "pool_keys"),
    )


def integrity_audit(tables: Tables) -> DataFrame:
    """Run the key checks, plus four checks for out-of-order block times and inconsistencies caused by skipped blocks."""
    blocks_df = with_running_aggregates(
        tables["blocks"],
        [],
        BY_BLOCK,
        previous_time=last_non_null("block_time").before(),
    )
    initialized_pools_df = (
        tables["pool_initializations"]
        .select(POOL_KEY, lit(True).alias("initialized"))
        .distinct()
    )
    positions_df = (
        with_running_aggregates(
            tables["position_updates"],
            POSITION_KEY,
            BY_EVENT,
            liquidity=running_sum("liquidity_delta"),
        )
        .groupBy(*POSITION_KEY)
        .agg(F.min("liquidity").alias("least"))
    )
    transfers_df = with_running_aggregates(
        tables["position_transfers"],
        POSITION_TOKEN_KEY,
        BY_EVENT,
        holder=last_non_null("to_address").before(),
    )
    return union_all(
        key_checks(tables),
        _summarize_check("time_reversal", blocks_df, "block_time < previous_time"),
        _summarize_check(
            "uninitialized_pool",
            tables["pool_keys"].join(initialized_pools_df, POOL_KEY, "left"),
            "initialized IS NULL",
        ),
        _summarize_check("negative_position", positions_df, "least < 0"),
        _summarize_check(
            "transfer_gap",
            transfers_df,
            col("from_address") != coalesce("holder", lit(ZERO_ADDRESS)),
        ),
    )


def liquidity_reconciliation(tables: Tables) -> DataFrame:
    """Return the count and size of mismatches between swap-reported liquidity and position history for each pool."""
    bounds_df = tables["position_updates"].selectExpr(
        POOL_KEY,
        "event_id",
        "stack(2, lower_bound, liquidity_delta, upper_bound, 0 - liquidity_delta) AS (tick, expected)",
    )
    swaps_df = tables["swaps"].selectExpr(
        POOL_KEY, "event_id", "tick_after AS tick", "liquidity_after"
    )
    mismatch_id = when(col("difference") != 0, col("event_id"))
    return (
        compute_running_bound_sums(
            bounds_df, swaps_df, [POOL_KEY], BY_EVENT, ["expected"]
        )
        .where("NOT is_bound")
        .groupBy(POOL_KEY, "event_id", "liquidity_after")
        .agg(
            (col("liquidity_after") - coalesce_zero(F.sum("expected"))).alias(
                "difference"
            )
        )
        .groupBy(POOL_KEY)
        .agg(
            count("*").alias("swap_count"),
            count(mismatch_id).alias("mismatch_count"),
            F.min(mismatch_id).alias("first_mismatch_event_id"),
            min_by("difference", mismatch_id).alias("first_difference"),
            F.max(abs_amount(col("difference"))).alias("max_abs_difference"),
        )
    )


def sale_rate_reconciliation(tables: Tables) -> DataFrame:
    """Return each execution's reported sale rates minus the rates of the order updates active at that time.

    Block time is non-decreasing in event id, so each update is active over one contiguous interval
    of the (time, event id) ordering. Its deltas are added to a running sum at the start of that
    interval and subtracted at the end. Neither endpoint precedes the update itself.
    """
    rate_columns = [f"sale_rate_delta{side}" for side in SIDES]
    executions_df = with_block_time(
        tables["twamm_virtual_order_executions"], tables
    ).selectExpr(
        POOL_KEY,
        "unix_seconds(block_time) AS second",
        "event_id",
        "token0_sale_rate",
        "token1_sale_rate",
    )
    rate_changes_df = (
        with_block_time(tables["twamm_order_updates"], tables)
        .selectExpr("*", "stack(2, start_time, 1, end_time, -1) AS (due, sign)")
        .selectExpr(
            POOL_KEY,
            "unix_seconds(greatest(block_time, due + INTERVAL '0.999999' SECOND)) AS second",
            "event_id",
            "sign",
            *(f"{column} * sign AS {column}" for column in rate_columns),
        )
    )
    running_sums = {name: running_sum(name) for name in ("sign", *rate_columns)}
    return (
        with_running_aggregates(
            union_all(executions_df, rate_changes_df),
            [POOL_KEY],
            BY_SECOND.then("event_id"),
            **running_sums,
        )
        .where("token0_sale_rate IS NOT NULL")
        .selectExpr(
            "event_id",
            POOL_KEY,
            "coalesce(sign, 0) AS updates_in_force",
            *(
                f"token{side}_sale_rate - coalesce(sale_rate_delta{side}, 0) AS difference{side}"
                for side in SIDES
            ),
        )
    )
