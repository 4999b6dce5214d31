"""The four hourly rollups, plus daily and rolling aggregates derived from the same flows.

Window partitions in this module have at most one row per hour or day, so their size is bounded by the date range.
When passed the ``ledger`` for its tables (see ``ledger.open_ledger``), a rollup aggregates it without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lead,
    lit,
    unix_seconds,
    when,
    xxhash64,
)

from tidebook.analytics import flows
from tidebook.functions.amounts import coalesce_zero
from tidebook.functions.digits import sum_products
from tidebook.functions.sides import SIDES, explode_sides
from tidebook.functions.times import HOUR, to_utc_date
from tidebook.operators.joins import union_all
from tidebook.operators.shuffles import SHARD_COLUMN
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import (
    Tables,
    enrich_pool_aggregates,
    get_facts_with_pool_columns,
    head_time,
    with_day,
    with_hour,
)

_HAS_PRICE = "delta0 != 0 AND delta1 != 0"


def _sum_columns(*names: str) -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in names]


def _shard_columns(df: DataFrame) -> list[str]:
    return [SHARD_COLUMN] if SHARD_COLUMN in df.columns else []


def _aggregate_by_token(contributions: DataFrame, *measures: str) -> DataFrame:
    return (
        contributions.groupBy(*_shard_columns(contributions), POOL_KEY, "hour", "token")
        .agg(*_sum_columns(*measures))
        .drop(SHARD_COLUMN)
    )


def hourly_volume_by_token(
    tables: Tables, ledger: DataFrame | None = None
) -> DataFrame:
    """Aggregate swap volume, fees and swap count by pool, hour and input token. Fees include donations."""
    if ledger is None:
        contributions = with_hour(
            union_all(flows.swap_inputs(tables), flows.donated_fees(tables)), tables
        )
    else:
        contributions = flows.ledger_volume(ledger)
    return _aggregate_by_token(contributions, "volume", "fees", "swap_count")


def hourly_revenue_by_token(
    tables: Tables, ledger: DataFrame | None = None
) -> DataFrame:
    """Aggregate protocol revenue from liquidity withdrawals by pool, hour and token."""
    if ledger is None:
        return _aggregate_by_token(
            with_hour(flows.withdrawal_revenue(tables), tables), "revenue"
        )
    return _aggregate_by_token(
        flows.revenue_from_updates(
            ledger.where("swap_count IS NULL"), SHARD_COLUMN, POOL_KEY, "hour"
        ),
        "revenue",
    )


def tvl_delta_by_token(tables: Tables, period: Column) -> DataFrame:
    """Sum TVL deltas by pool, token and ``period``, an expression over ``hour`` that is also aliased to ``hour``."""
    changes = with_hour(flows.tvl_changes(tables), tables)
    sums = changes.groupBy(POOL_KEY, period.alias("hour")).agg(
        *_sum_columns("delta0", "delta1")
    )
    return enrich_pool_aggregates(sums, tables, *PAIR_KEY).select(
        POOL_KEY, "hour", explode_sides("token", "delta")
    )


def hourly_tvl_delta_by_token(
    tables: Tables, ledger: DataFrame | None = None
) -> DataFrame:
    """Sum TVL deltas by pool and token for each hour in which the pool had an event."""
    # Ledger aggregation would merge duplicate pool keys. They must produce duplicate rows so that a refresh rejects them.
    if (
        ledger is None
        or not tables["pool_keys"]
        .groupBy(xxhash64(POOL_KEY))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return tvl_delta_by_token(tables, col("hour"))
    sums = (
        flows.ledger_tvl_changes(ledger)
        .groupBy(SHARD_COLUMN, POOL_KEY, *PAIR_KEY, "hour")
        .agg(*_sum_columns("delta0", "delta1"))
    )
    return sums.select(POOL_KEY, "hour", explode_sides("token", "delta"))


def hourly_tvl_flows(tables: Tables) -> DataFrame:
    """Sum each pool's hourly TVL deltas by source: swaps, deposits, withdrawals, collections or donations."""
    changes = with_hour(flows.tvl_changes(tables), tables)
    return changes.groupBy(POOL_KEY, "hour", "source").agg(
        *_sum_columns("delta0", "delta1"), count("*").alias("event_count")
    )


def block_pair_deltas(tables: Tables, ledger: DataFrame | None = None) -> DataFrame:
    """Compute net swap deltas by block and token pair, across all of the pair's pools."""
    if ledger is None:
        swaps = with_hour(
            get_facts_with_pool_columns(tables, "swaps", *PAIR_KEY).withColumn(
                "swap_count", lit(1)
            ),
            tables,
        )
    else:
        swaps = ledger.where("source = 'swaps'")
    by_block = swaps.groupBy(*_shard_columns(swaps), *PAIR_KEY, "hour", "block_number")
    return by_block.agg(*_sum_columns("delta0", "delta1", "swap_count"))


def prices_from_block_deltas(block_deltas: DataFrame) -> DataFrame:
    """Compute each pair's hourly price as the mean of ``|delta1 / delta0|`` over blocks, weighted by ``|delta0 * delta1|``.

    Blocks in which either token nets to zero are excluded, so trades reversed within a block cannot
    affect the price. ``k_volume`` (the sum of the weights) and ``total`` are exact at any magnitude.
    """
    sums = sum_products(
        block_deltas.where(_HAS_PRICE),
        by=[*_shard_columns(block_deltas), *PAIR_KEY, "hour"],
        products={"k_volume": ("delta0", "delta1"), "total": ("delta1", "delta1")},
        plain_sums=["swap_count"],
    )
    return sums.drop(SHARD_COLUMN).withColumn(
        "price", expr("double(total) / double(k_volume)")
    )


def rounded_prices(block_deltas: DataFrame) -> DataFrame:
    """Compute only the ``price`` of :func:`prices_from_block_deltas`. All terms are positive, so double precision suffices."""
    price_sql = "sum(double(delta1) * double(delta1)) / sum(abs(double(delta0) * double(delta1))) AS price"
    return (
        block_deltas.where(_HAS_PRICE).groupBy(*PAIR_KEY, "hour").agg(expr(price_sql))
    )


def hourly_price_data(tables: Tables, ledger: DataFrame | None = None) -> DataFrame:
    """Compute the hourly volume-weighted price of each pair."""
    return prices_from_block_deltas(block_pair_deltas(tables, ledger))


def daily_pool_tvl(tables: Tables) -> DataFrame:
    """Compute each pool's end-of-day TVL from its first event onward, forward-filling days without events."""
    daily_window = Window.partitionBy(POOL_KEY).orderBy("active_day")
    fill_end_date = coalesce(
        date_sub(lead("active_day").over(daily_window), 1),
        to_utc_date(head_time(tables)),
    )
    return (
        with_day(flows.tvl_changes(tables), tables)
        .groupBy(POOL_KEY, col("day").alias("active_day"))
        .agg(*_sum_columns("delta0", "delta1"))
        .withColumns(
            {
                "until": fill_end_date,
                **{
                    f"tvl{side}": F.sum(f"delta{side}").over(daily_window)
                    for side in SIDES
                },
            }
        )
        .withColumn(
            "day", expr("explode(sequence(unix_date(active_day), unix_date(until)))")
        )
        .selectExpr(
            POOL_KEY,
            "date_from_unix_date(day) AS day",
            *(
                f"IF(day = unix_date(active_day), delta{side}, 0) AS delta{side}"
                for side in SIDES
            ),
            "tvl0",
            "tvl1",
        )
    )


def token_daily_stats(tables: Tables) -> DataFrame:
    """Aggregate volume, fees and protocol revenue by token and day across all pools."""
    measures = ("volume", "fees", "revenue", "swap_count")
    contributions = union_all(
        flows.swap_inputs(tables),
        flows.donated_fees(tables),
        flows.withdrawal_revenue(tables),
    )
    return (
        with_day(contributions, tables)
        .groupBy("token", "day", POOL_KEY)
        .agg(*_sum_columns(*measures))
        .groupBy("token", "day")
        .agg(*_sum_columns(*measures), count("*").alias("pool_count"))
    )


def rolling_24h_volume(tables: Tables) -> DataFrame:
    """For each hour in which a pool traded, sum its swap volume and fees over that hour and the preceding 23."""
    side_measures = {
        f"{measure}{side}": when(col("side") == side, col(measure)).otherwise(0)
        for measure in ("volume", "fees")
        for side in SIDES
    }
    measures = (*side_measures, "swap_count")
    rolling_window = (
        Window.partitionBy(POOL_KEY)
        .orderBy(unix_seconds("hour"))
        .rangeBetween(-23 * HOUR, 0)
    )
    return (
        with_hour(flows.swap_inputs(tables), tables)
        .withColumns(side_measures)
        .groupBy(POOL_KEY, "hour")
        .agg(*_sum_columns(*measures))
        .select(
            POOL_KEY,
            "hour",
            *(F.sum(name).over(rolling_window).alias(name) for name in measures),
        )
    )
