"""Summaries of a store's published tables, for dashboards and for sanity-checking a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, lower

from tidebook.analytics.ticks import NET_LIQUIDITY_COL
from tidebook.functions.amounts import coalesce_zero
from tidebook.functions.sides import SIDES
from tidebook.functions.times import HOUR
from tidebook.ingest.pools import POOL_JOIN_KEY
from tidebook.operators.joins import lookup_join, union_all
from tidebook.sources.schemas import (
    AMOUNT_TYPE,
    CHAIN_TABLES,
    FACT_TABLES,
    PAIR_KEY,
    POOL_KEY,
    TABLES,
)
from tidebook.sources.tables import (
    Tables,
    union_event_keys,
    enrich_pool_aggregates,
    with_block_time,
)

_HEADLINE_STATS = ("volume0_24h", "volume1_24h", "tvl0_total", "tvl1_total")


def with_pool_id(df: DataFrame, tables: Tables) -> DataFrame:
    """Replace the pool key hash with the pool's on-chain identifier: core contract and pool id."""
    other_columns = [name for name in df.columns if name != POOL_KEY]
    return enrich_pool_aggregates(df, tables, *POOL_JOIN_KEY).select(
        *POOL_JOIN_KEY, *other_columns
    )


def build_pool_overview(tables: Tables) -> DataFrame:
    """Return each pool's current tick, liquidity, 24-hour volume and TVL."""
    snapshots = tables["pool_states"].join(tables["last_24h_pool_stats"], POOL_KEY)
    return with_pool_id(
        snapshots.select(
            POOL_KEY, "tick", "liquidity", "last_event_id", *_HEADLINE_STATS
        ),
        tables,
    )


def build_pool_directory(tables: Tables) -> DataFrame:
    """Return every pool key, with flags for whether the stream declared it and whether it is listed as MEV-resist."""
    mev_resist_pools = tables["mev_resist_pool_keys"].select(
        POOL_KEY, lit(True).alias("listed")
    )
    return (
        tables["pool_keys"]
        .join(mev_resist_pools, POOL_KEY, "left")
        .selectExpr(
            *POOL_JOIN_KEY,
            *PAIR_KEY,
            "fee",
            "tick_spacing",
            "extension",
            "declared_seq IS NOT NULL AS is_new",
            "listed IS TRUE AS mev_resist",
        )
    )


def list_indexed_events(tables: Tables) -> DataFrame:
    """Return the event key, block time and pool id of every row in the sixteen fact tables."""
    events = with_block_time(union_event_keys(tables, FACT_TABLES), tables)
    return lookup_join(
        events, tables["pool_keys"].select(POOL_KEY, "pool_id"), [POOL_KEY], "left"
    ).selectExpr(
        "event_id",
        "table_name AS route",
        "block_number",
        "block_time",
        "transaction_index",
        "event_index",
        "transaction_hash",
        "emitter",
        "pool_id",
    )


def _get_cursor_value(tables: Tables, column: str = "order_key") -> Column:
    return tables["cursor"].select(column).scalar()


def _ids(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Return every row's ``table_name``, ``id`` and block number, plus one placeholder per table with a null ``is_row``."""

    def select_ids(name: str) -> DataFrame:
        key_exprs = (
            [f"{TABLES[name].key[0]} AS id", "block_number"]
            if name in CHAIN_TABLES
            else []
        )
        return tables[name].selectExpr(
            f"'{name}' AS table_name", "TRUE AS is_row", *key_exprs
        )

    spark = tables["blocks"].sparkSession
    placeholders = spark.range(1, numPartitions=1).select(
        explode(lit(list(table_names))).alias("table_name")
    )
    return union_all(placeholders, *map(select_ids, table_names))


def build_export_overview(exported_tables: Tables) -> DataFrame:
    """Return the row count, id range and id sum of each exported table, for validating a copy."""
    return (
        _ids(exported_tables, (*CHAIN_TABLES, "pool_keys", "mev_resist_pool_keys"))
        .groupBy("table_name")
        .agg(
            count("is_row").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum(col("id").cast(AMOUNT_TYPE)).alias("id_sum"),
        )
        .withColumn("cursor_order_key", _get_cursor_value(exported_tables))
        .withColumn(
            "cursor_unique_key", lower(_get_cursor_value(exported_tables, "unique_key"))
        )
    )


def build_handover_overview(exported_tables: Tables, node_tables: Tables) -> DataFrame:
    """Count, per chain table, the rows that a node restored from an export and those it then dropped or added."""
    streamed_blocks = node_tables["blocks"].where("delivered_seq IS NOT NULL")
    current_ids = _ids(node_tables, CHAIN_TABLES).withColumn(
        "first_own_block", streamed_blocks.agg(F.min("block_number")).scalar()
    )
    restored_rows = _ids(exported_tables, CHAIN_TABLES).selectExpr(
        "table_name", "is_row AS was_restored"
    )
    added_count = count_if(col("block_number") >= col("first_own_block"))
    return (
        union_all(current_ids, restored_rows)
        .groupBy("table_name")
        .agg(
            count("was_restored").alias("restored"),
            (count("was_restored") + added_count - count("is_row")).alias("dropped"),
            added_count.alias("added"),
            F.sum(col("id").cast(AMOUNT_TYPE)).alias("id_sum"),
        )
        .withColumns(
            {
                "start_cursor": _get_cursor_value(exported_tables),
                "final_cursor": _get_cursor_value(node_tables),
            }
        )
    )


def compute_token_totals(tables: Tables) -> DataFrame:
    """Sum the rollups by token across all pools and hours, and include the highest block that they reflect."""
    tvl = tables["hourly_tvl_delta_by_token"].withColumnRenamed("delta", "tvl")
    measures = ("tvl", "volume", "fees", "swap_count", "revenue")
    as_of_block = tables["blocks"].agg(F.max("block_number")).scalar()
    return (
        union_all(
            tvl, tables["hourly_volume_by_token"], tables["hourly_revenue_by_token"]
        )
        .groupBy("token")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures))
        .select("token", as_of_block.alias("as_of_block"), *measures)
    )


def list_indexed_blocks(tables: Tables) -> DataFrame:
    """Return every block with its event count and the store's cursor."""
    event_counts = union_event_keys(tables, FACT_TABLES).groupBy("block_number").count()
    return (
        tables["blocks"]
        .join(event_counts, "block_number", "left")
        .select(
            "block_number",
            "block_hash",
            "block_time",
            coalesce_zero("count").alias("event_count"),
            _get_cursor_value(tables).alias("final_cursor"),
        )
    )


def build_recovery_overview(tables: Tables, discarded: Tables) -> DataFrame:
    """Return each pool's state after a recovery and its number of ``discarded`` events."""
    deleted_counts = (
        union_event_keys(discarded, FACT_TABLES)
        .groupBy(POOL_KEY)
        .agg(count("*").alias("deleted"))
    )
    tick_counts = (
        tables["tick_liquidity"]
        .where(f"{NET_LIQUIDITY_COL} != 0")
        .groupBy(POOL_KEY)
        .agg(count("*").alias("ticks"))
    )
    return (
        tables["pool_states"]
        .join(deleted_counts, POOL_KEY, "left")
        .join(tick_counts, POOL_KEY, "left")
        .select(
            POOL_KEY,
            coalesce_zero("deleted").alias("deleted_events"),
            "tick",
            "liquidity",
            coalesce_zero("ticks").alias("tick_count"),
        )
    )


def build_operational_overview(tables: Tables) -> DataFrame:
    """Join the four operational snapshots into one row per pool."""
    future_delta_stats = (
        tables["twamm_future_sale_rate_deltas"]
        .groupBy(POOL_KEY)
        .agg(
            count("*").alias("future_delta_count"),
            F.min("change_time").alias("next_delta_time"),
        )
    )
    return (
        tables["pool_states"]
        .drop("last_liquidity_update_event_id")
        .join(tables["twamm_pool_states"].drop("last_event_id"), POOL_KEY, "left")
        .join(future_delta_stats, POOL_KEY, "left")
        .join(tables["oracle_pool_states"], POOL_KEY, "left")
        .fillna({"future_delta_count": 0})
    )


def build_analytical_overview(tables: Tables) -> DataFrame:
    """Return the main metrics from the rollups and analytical snapshots, one row per pool."""
    revenue = (
        enrich_pool_aggregates(tables["hourly_revenue_by_token"], tables, *PAIR_KEY)
        .groupBy(POOL_KEY)
        .agg(
            *(
                expr(f"sum(IF(token = token{side}, revenue, 0)) AS revenue{side}")
                for side in SIDES
            )
        )
    )
    pair_stats = (
        tables["hourly_price_data"]
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("price_hours"))
        .join(tables["realized_volatility"], list(PAIR_KEY), "left")
    )
    depth_level_counts = (
        tables["market_depth"].groupBy(POOL_KEY).agg(count("*").alias("depth_levels"))
    )
    return (
        lookup_join(tables["pool_keys"], pair_stats, PAIR_KEY, "left")
        .join(tables["last_24h_pool_stats"], POOL_KEY)
        .join(revenue, POOL_KEY, "left")
        .join(depth_level_counts, POOL_KEY, "left")
        .select(
            POOL_KEY,
            *_HEADLINE_STATS,
            *(
                coalesce_zero(name).alias(name)
                for name in ("revenue0", "revenue1", "price_hours")
            ),
            "realized_volatility",
            coalesce_zero("depth_levels").alias("depth_levels"),
        )
    )


def union_rollups(tables: Tables, first_hour: int | None) -> DataFrame:
    """Union the four rollups into a common schema. ``first_hour`` is the first refreshed hour, or ``None`` for all."""
    is_refreshed = (
        "TRUE" if first_hour is None else f"unix_seconds(hour) >= {first_hour}"
    )
    column_mappings = {
        "volume": (
            "hourly_volume_by_token",
            POOL_KEY,
            "token",
            "volume",
            "fees",
            "swap_count",
        ),
        "revenue": (
            "hourly_revenue_by_token",
            POOL_KEY,
            "token",
            "revenue",
            "NULL",
            "NULL",
        ),
        "tvl": (
            "hourly_tvl_delta_by_token",
            POOL_KEY,
            "token",
            "delta",
            "NULL",
            "NULL",
        ),
        "price": (
            "hourly_price_data",
            "token0",
            "token1",
            "k_volume",
            "total",
            "swap_count",
        ),
    }
    return union_all(
        *(
            tables[table].selectExpr(
                f"'{name}' AS rollup_name",
                f"{subject} AS subject",
                f"{token} AS token",
                "hour",
                f"string({value1}) AS value1",
                f"string({value2}) AS value2",
                f"bigint({swap_count}) AS swap_count",
                f"{is_refreshed} AS refreshed",
            )
            for name, (
                table,
                subject,
                token,
                value1,
                value2,
                swap_count,
            ) in column_mappings.items()
        )
    )


def classify_upsert_outcomes(
    name: str,
    result_df: DataFrame,
    previous_df: DataFrame,
    recomputed_df: DataFrame,
    since: int,
) -> DataFrame:
    """Label each row of an upserted rollup as kept, inserted, replaced or stale."""
    key_columns = list(TABLES[name].key)
    in_refresh_window = f"unix_seconds(hour) > {since - HOUR}"
    state_expr = f"""
        CASE
            WHEN NOT {in_refresh_window} THEN 'kept'
            WHEN was_there IS NULL THEN 'inserted'
            WHEN was_recomputed THEN 'replaced'
            ELSE 'stale'
        END
    """
    return (
        result_df.join(
            previous_df.where(in_refresh_window).selectExpr(
                *key_columns, "TRUE AS was_there"
            ),
            key_columns,
            "left",
        )
        .join(
            recomputed_df.selectExpr(*key_columns, "TRUE AS was_recomputed"),
            key_columns,
            "left",
        )
        .selectExpr(*result_df.columns, f"{state_expr} AS state")
    )
