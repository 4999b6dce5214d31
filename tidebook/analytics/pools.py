"""Pool price and active liquidity.

A pool's base event is its latest swap or, if it has none, its latest initialization. It sets the price
and starting liquidity. Later position updates adjust that liquidity if their range contains the base tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from tidebook.functions.amounts import coalesce_zero
from tidebook.functions.prices import is_tick_in_range
from tidebook.operators.joins import union_all
from tidebook.operators.ordered import (
    BY_EVENT,
    running_sum,
    last_non_null,
    with_running_aggregates,
)
from tidebook.session import materialize
from tidebook.sources.schemas import AMOUNT_TYPE, POOL_KEY
from tidebook.sources.tables import Tables, head_time, join_by_pool, with_block_time

STATE_FACTS = ("swaps", "pool_initializations", "position_updates")


def price_events(tables: Tables) -> DataFrame:
    """Union swaps and initializations into a common schema with ``kind``, ``sqrt_ratio``, ``tick`` and ``liquidity``."""
    key_columns = (POOL_KEY, "event_id", "block_number")
    return union_all(
        tables["swaps"].selectExpr(
            *key_columns,
            "'swap' AS kind",
            "sqrt_ratio_after AS sqrt_ratio",
            "tick_after AS tick",
            "liquidity_after AS liquidity",
        ),
        tables["pool_initializations"].selectExpr(
            *key_columns,
            "'initialization' AS kind",
            "sqrt_ratio",
            "tick",
            f"CAST(0 AS {AMOUNT_TYPE}) AS liquidity",
        ),
    )


def state_events(tables: Tables) -> DataFrame:
    """Union price events and position updates into a common schema. For updates, ``liquidity`` is a delta."""
    updates = tables["position_updates"].selectExpr(
        POOL_KEY,
        "event_id",
        "'position' AS kind",
        "liquidity_delta AS liquidity",
        "lower_bound",
        "upper_bound",
    )
    return union_all(price_events(tables).drop("block_number"), updates)


def _price_event_priority() -> Column:
    """Return a sort key that orders price events by ID, with all initializations before all swaps."""
    return expr(f"IF(kind = 'swap', event_id, event_id - {2**63 - 1} - 1)")


def latest_price_events(prices: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each pool's base event, in a single pass with partial aggregation."""
    return prices.groupBy(POOL_KEY).agg(
        *(max_by(name, _price_event_priority()).alias(name) for name in columns)
    )


def compute_pool_states(pools: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the state of each pool in ``pools`` after ``events``, which use the :func:`state_events` schema."""
    base_events = latest_price_events(
        events.where("kind != 'position'"),
        "event_id",
        "sqrt_ratio",
        "tick",
        "liquidity",
    ).withColumnsRenamed({"event_id": "base_event_id", "liquidity": "base_liquidity"})
    updates = events.where("kind = 'position'").select(
        POOL_KEY, "event_id", "liquidity", "lower_bound", "upper_bound"
    )
    affects_liquidity = (col("event_id") > col("base_event_id")) & is_tick_in_range(
        col("tick")
    )
    # A placeholder row per pool retains pools without updates and avoids a second scan of the swaps.
    return (
        join_by_pool(
            union_all(updates, pools.select(POOL_KEY, lit(True).alias("listed"))),
            base_events,
            "left",
        )
        .groupBy(*base_events.columns)
        .agg(
            F.sum(when(affects_liquidity, col("liquidity"))).alias("added"),
            F.max("event_id").alias("last_liquidity_update_event_id"),
            F.max("listed").alias("listed"),
        )
        .where("listed")
        .select(
            POOL_KEY,
            "sqrt_ratio",
            "tick",
            (coalesce_zero("base_liquidity") + coalesce_zero("added")).alias(
                "liquidity"
            ),
            greatest("base_event_id", "last_liquidity_update_event_id").alias(
                "last_event_id"
            ),
            "last_liquidity_update_event_id",
        )
    )


def compact_state_events(events: DataFrame) -> DataFrame:
    """Drop events that can no longer affect their pool's state, regardless of which events arrive later.

    Keeps the base event and subsequent updates. If the base event is an initialization, all updates
    are kept, because a swap with any ID would supersede it.
    """
    base_events = latest_price_events(
        events.where("kind != 'position'"),
        "event_id",
        "kind",
        "sqrt_ratio",
        "tick",
        "liquidity",
    )
    last_swaps = (
        events.where("kind = 'swap'")
        .groupBy(POOL_KEY)
        .agg(F.max("event_id").alias("last_swap_id"))
    )
    updates = join_by_pool(events.where("kind = 'position'"), last_swaps, "left")
    return union_all(
        base_events,
        updates.where("(event_id < last_swap_id) IS NOT TRUE").drop("last_swap_id"),
    )


def pool_states(tables: Tables) -> DataFrame:
    """Return each pool's current price, tick and active liquidity. The price is null if there is no base event."""
    return compute_pool_states(tables["pool_keys"], state_events(tables))


def colocated_pool_states(tables: Tables) -> DataFrame:
    """Compute :func:`pool_states` without a shuffle for tables that are bucketed by pool.

    A union or salting would stop Spark from using the bucketing, so this only joins and aggregates by pool.
    """

    def get_latest_events(table_name: str, *state_exprs: str) -> DataFrame:
        event = struct("event_id", *map(expr, state_exprs))
        return tables[table_name].groupBy(POOL_KEY).agg(F.max(event).alias(table_name))

    swaps = get_latest_events(
        "swaps",
        "sqrt_ratio_after AS sqrt_ratio",
        "tick_after AS tick",
        "liquidity_after AS liquidity",
    )
    initializations = get_latest_events(
        "pool_initializations",
        "sqrt_ratio",
        "tick",
        f"CAST(0 AS {AMOUNT_TYPE}) AS liquidity",
    )
    affects_liquidity = (col("event_id") > col("base.event_id")) & is_tick_in_range(
        col("base.tick")
    )
    return (
        tables["pool_keys"]
        .join(swaps, POOL_KEY, "left")
        .join(initializations, POOL_KEY, "left")
        .select(POOL_KEY, coalesce("swaps", "pool_initializations").alias("base"))
        .join(tables["position_updates"], POOL_KEY, "left")
        .groupBy(POOL_KEY, "base")
        .agg(
            F.sum(when(affects_liquidity, col("liquidity_delta"))).alias("added"),
            F.max("event_id").alias("last_liquidity_update_event_id"),
        )
        .select(
            POOL_KEY,
            "base.sqrt_ratio",
            "base.tick",
            (coalesce_zero("base.liquidity") + coalesce_zero("added")).alias(
                "liquidity"
            ),
            greatest("base.event_id", "last_liquidity_update_event_id").alias(
                "last_event_id"
            ),
            "last_liquidity_update_event_id",
        )
    )


def latest_swaps(tables: Tables) -> DataFrame:
    """Return each pool's latest swap, token pair, fee and swap count. Pools without swaps are omitted."""
    swap = struct("event_id", "delta0", "delta1", "tick_after", "liquidity_after")
    latest_swap = (
        tables["swaps"]
        .groupBy(POOL_KEY)
        .agg(F.max(swap).alias("swap"), count("*").alias("swap_count"))
    )
    return latest_swap.join(tables["pool_keys"], POOL_KEY).select(
        POOL_KEY, "token0", "token1", "fee", "swap.*", "swap_count"
    )


def price_ages(tables: Tables) -> DataFrame:
    """Return the event that set each pool's current price, with its age in seconds as of the head block."""
    return with_block_time(
        latest_price_events(
            price_events(tables), "kind", "event_id", "block_number", "tick"
        ),
        tables,
    ).select(
        POOL_KEY,
        "kind",
        "event_id",
        "tick",
        col("block_time").alias("priced_at"),
        (unix_seconds(head_time(tables)) - unix_seconds("block_time")).alias(
            "age_seconds"
        ),
    )


def last_event_ids(tables: Tables) -> DataFrame:
    """Compute only the ``last_event_id`` of :func:`pool_states`, which requires neither prices nor a join."""

    def max_event_id(kind: str) -> Column:
        return F.max(when(col("kind") == kind, col("event_id")))

    last_event_id = greatest(
        coalesce(max_event_id("swap"), max_event_id("initialization")),
        max_event_id("position"),
    )
    return (
        state_events(tables).groupBy(POOL_KEY).agg(last_event_id.alias("last_event_id"))
    )


def pool_state_history(tables: Tables) -> DataFrame:
    """Return the pool state immediately after each swap, initialization and position update."""
    events = state_events(tables)
    price_state = struct("event_id", "sqrt_ratio", "tick", "liquidity")
    # Swaps carry the full pool state, so only the other events depend on preceding rows.
    events_with_base = materialize(
        with_running_aggregates(
            events,
            [POOL_KEY],
            BY_EVENT,
            swap=last_non_null(when(col("kind") == "swap", price_state)),
            initialization=last_non_null(
                when(col("kind") == "initialization", price_state)
            ),
        )
        .where("kind != 'swap'")
        .withColumn("base", coalesce("swap", "initialization"))
        .select(
            "event_id",
            POOL_KEY,
            "kind",
            "base",
            col("base.event_id").alias("base_event_id"),
            when(is_tick_in_range(col("base.tick")), col("liquidity")).alias("change"),
        )
    )
    non_swap_states = with_running_aggregates(
        events_with_base,
        [POOL_KEY, "base_event_id"],
        BY_EVENT,
        added=running_sum("change"),
    ).select(
        "event_id",
        POOL_KEY,
        "kind",
        "base.sqrt_ratio",
        "base.tick",
        (coalesce_zero("base.liquidity") + coalesce_zero("added")).alias("liquidity"),
    )
    return union_all(
        non_swap_states, events.where("kind = 'swap'").select(*non_swap_states.columns)
    )
