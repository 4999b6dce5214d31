"""Refresh the hourly rollups and publish the three analytical snapshots built on them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds

from tidebook.analytics import flows, rollups
from tidebook.analytics.depth import depth_from_ticks, pair_median_tick
from tidebook.analytics.ledger import open_ledger
from tidebook.analytics.market import (
    VOLATILITY_WINDOW,
    pool_stats_from_rollups,
    volatility_from_prices,
)
from tidebook.analytics.ticks import tick_liquidity
from tidebook.functions.amounts import negate
from tidebook.functions.times import DAY, HOUR, timestamp_lit
from tidebook.operators.joins import lookup_join, union_all
from tidebook.operators.shuffles import SHARD_COLUMN, pack_columns, unpack_columns
from tidebook.plans.validation import require_unique_keys
from tidebook.session import concurrently
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY, REFERENCE_PRICE_TABLES, TABLES
from tidebook.sources.store import Transaction, Version
from tidebook.sources.tables import (
    BlockRange,
    Tables,
    find_first_block_since,
    get_head_timestamp,
    with_hour,
)

ROLLUP_QUERIES = {
    "hourly_volume_by_token": rollups.hourly_volume_by_token,
    "hourly_revenue_by_token": rollups.hourly_revenue_by_token,
    "hourly_price_data": rollups.hourly_price_data,
    "hourly_tvl_delta_by_token": rollups.hourly_tvl_delta_by_token,
}
TVL_ROLLUP = "hourly_tvl_delta_by_token"
_PRICED_SWAP_COLUMNS = (POOL_KEY, *PAIR_KEY, "block_number", "hour")


def build_rollup_from_ledger(
    version: Version, name: str, chain: Tables, ledger: DataFrame
) -> DataFrame:
    """Build a rollup from the ledger of ``chain``, reusing its sharding so the write needs no extra shuffle."""
    return version.with_partition(name, ROLLUP_QUERIES[name](chain, ledger))


def refresh_rollup(
    tx: Transaction,
    name: str,
    since: int | None = None,
    keep_vanished: bool = False,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Recompute a rollup from the start of the hour containing ``since`` and return the recomputed rows.

    Args:
        since: Unix seconds; older rows are neither read nor written. If ``None``, or if the
            rollup was never built, all hours are computed.
        keep_vanished: upsert, retaining the existing rows of keys that are not recomputed because all
            their events were orphaned. Recomputed rows always replace existing rows with the same key.
        ledger: an open ledger covering at least those hours, which several rollups can share.
    """
    first_hour = _get_refresh_start_hour(tx, since, name)
    before = tx.frozen()
    chain = _read_chain_since(tx, first_hour)
    rollup_df = (
        ROLLUP_QUERIES[name](chain)
        if ledger is None
        else build_rollup_from_ledger(tx, name, chain, ledger)
    )
    recomputed = _replace_hours(tx, name, rollup_df, first_hour)
    if keep_vanished and first_hour is not None:
        tx.append(
            name,
            before.read(name, first_hour).join(
                recomputed, list(TABLES[name].key), "left_anti"
            ),
        )
    if name == TVL_ROLLUP:
        _refresh_tvl_totals(tx, before, first_hour)
    return recomputed


def build_rollups(tx: Transaction) -> None:
    """Fully rebuild the four rollups from a shared ledger, leaving the snapshots unchanged."""
    with open_ledger(tx, partial(tx.set_aside, "swap_totals")) as ledger:
        concurrently(
            tx.spark,
            *(
                partial(refresh_rollup, tx, name, ledger=ledger)
                for name in ROLLUP_QUERIES
            ),
        )


def refresh_analytical(
    tx: Transaction,
    since: int | None = None,
    as_of: int | None = None,
    ticks: DataFrame | None = None,
    until: int | None = None,
) -> int | None:
    """Refresh the four rollups from ``since`` onward and the three snapshots, and return the first recomputed hour.

    With ``since``, the refresh is incremental: older events are not read, TVL totals are adjusted for
    the replaced hours, and market depth is recomputed only for active pools and the pools of active pairs.

    Args:
        since: Unix seconds; ``None`` recomputes all hours, as does the first refresh.
        as_of: end of the 24-hour statistics window, in Unix seconds; defaults to the head block's timestamp.
        ticks: an up-to-date tick liquidity table, to avoid re-aggregating the position updates.
        until: exclude blocks after this timestamp, reproducing a refresh run at that time.
    """
    first_hour = _get_refresh_start_hour(tx, since, *ROLLUP_QUERIES)
    before = tx.frozen()
    end = None if until is None else find_first_block_since(tx, until + 1)
    chain = _read_chain_since(tx, first_hour, end)
    history = BlockRange(tx, end=end)
    head_timestamp = get_head_timestamp(chain) or get_head_timestamp(history)
    rewritten: dict[str, DataFrame] = {}

    def recompute_rollup(name: str) -> None:
        rewritten[name] = _replace_hours(
            tx, name, build_rollup_from_ledger(tx, name, chain, ledger), first_hour
        )

    def publish_snapshot(name: str, df: DataFrame) -> None:
        tx.replace(name, df)
        rewritten[name] = tx[name]

    def refresh_tvl() -> None:
        recompute_rollup(TVL_ROLLUP)
        _refresh_tvl_totals(tx, before, first_hour)

    def refresh_pool_stats() -> None:
        concurrently(
            tx.spark, refresh_tvl, partial(recompute_rollup, "hourly_volume_by_token")
        )
        window_end = head_timestamp if as_of is None else as_of
        volume, tvl = (
            tx.read(name, window_end - DAY)
            for name in ("hourly_volume_by_token", TVL_ROLLUP)
        )
        publish_snapshot(
            "last_24h_pool_stats",
            pool_stats_from_rollups(
                tx["pool_keys"], volume, tvl, window_end, tx["tvl_totals"]
            ),
        )

    def refresh_volatility() -> None:
        recompute_rollup("hourly_price_data")
        recent_prices = tx.read("hourly_price_data", head_timestamp - VOLATILITY_WINDOW)
        publish_snapshot(
            "realized_volatility", volatility_from_prices(recent_prices, head_timestamp)
        )

    def refresh_rollups_and_stats() -> None:
        concurrently(
            tx.spark,
            refresh_pool_stats,
            refresh_volatility,
            partial(recompute_rollup, "hourly_revenue_by_token"),
        )
        require_unique_keys(rewritten, rewritten)

    liquidity = tick_liquidity(history) if ticks is None else ticks
    with open_ledger(chain, partial(tx.set_aside, "swap_totals")) as ledger:
        priced_blocks = ledger.where("is_priced").select(
            SHARD_COLUMN, *_PRICED_SWAP_COLUMNS
        )
        refresh_market_depth = partial(
            _refresh_depth, tx, before, liquidity, priced_blocks, first_hour, end
        )
        concurrently(tx.spark, refresh_market_depth, refresh_rollups_and_stats)
    return first_hour


def _get_refresh_start_hour(
    tx: Transaction, since: int | None, *table_names: str
) -> int | None:
    """Truncate ``since`` to the hour, or return ``None`` (full refresh) if it is unset or any table was never built."""
    return (
        since - since % HOUR
        if since is not None and all(name in tx for name in table_names)
        else None
    )


def _read_chain_since(
    tx: Transaction, since: int | None, end: int | None = None
) -> Tables:
    return BlockRange(
        tx, None if since is None else find_first_block_since(tx, since), end, since
    )


def _replace_hours(
    tx: Transaction, name: str, df: DataFrame, first_hour: int | None
) -> DataFrame:
    if first_hour is None:
        tx.replace(name, df)
        return tx[name]
    staged = tx.stage(name, df.where(col("hour") >= timestamp_lit(first_hour)))
    tx.replace_from(name, first_hour, staged)
    return staged.rows


def _refresh_tvl_totals(
    tx: Transaction, before: Version, first_hour: int | None
) -> None:
    if first_hour is None:
        tx.replace("tvl_totals", _sum_deltas(tx[TVL_ROLLUP]))
    else:
        apply_tvl_deltas(
            tx, before.read(TVL_ROLLUP, first_hour), tx.read(TVL_ROLLUP, first_hour)
        )


def apply_tvl_deltas(
    tx: Transaction, old_deltas: DataFrame, new_deltas: DataFrame
) -> None:
    """Keep ``tvl_totals`` equal to the sum over all hours by subtracting ``old_deltas`` and adding ``new_deltas``."""
    name = "tvl_totals"
    if name not in tx:
        tx.replace(name, _sum_deltas(tx[TVL_ROLLUP]))
        return
    reversals = old_deltas.withColumn("delta", negate(col("delta")))
    net_changes = tx.set_aside("tvl_changes", _sum_deltas(new_deltas, reversals))
    buckets = tx.partitions_of(name, net_changes)
    tx.overwrite(
        name, buckets, _sum_deltas(tx.read_partitions(name, buckets), net_changes)
    )


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    sums = (
        pack_columns(union_all(*deltas))
        .groupBy(POOL_KEY, "token")
        .agg(F.sum("delta").alias("delta"))
    )
    return unpack_columns(sums.where("delta != 0"))


def _refresh_depth(
    tx: Transaction,
    before: Version,
    ticks: DataFrame,
    priced_blocks: DataFrame,
    first_hour: int | None,
    end: int | None,
) -> None:
    """Refresh market depth. ``priced_blocks`` lists each pool's blocks with a priced swap from ``first_hour`` onward."""
    name = "market_depth"
    history = BlockRange(tx, end=end)
    if _get_refresh_start_hour(tx, first_hour, *REFERENCE_PRICE_TABLES, name) is None:
        if first_hour is not None:
            # The rollups were built without the reference prices, which need a one-time backfill over the full history.
            priced_blocks = with_hour(
                flows.swap_totals(history).where("is_priced"), history
            ).select(*_PRICED_SWAP_COLUMNS)
        depths = depth_from_ticks(
            tx,
            ticks,
            _build_reference_ticks(tx, history, priced_blocks),
            tx.buckets(name),
        )
        tx.replace(name, tx.with_partition(name, depths))
        rewritten = tx[name]
    else:
        repriced_pools = _update_reference_ticks(tx, priced_blocks, first_hour, end)
        # Pools with orphaned position updates are found through the previous TVL rows of the replaced hours.
        activity_dfs = (
            repriced_pools,
            _read_chain_since(tx, first_hour, end)["position_updates"],
            before.read(TVL_ROLLUP, first_hour),
        )
        affected_pools = tx.set_aside(
            "affected_pools",
            union_all(*(df.select(POOL_KEY) for df in activity_dfs)).distinct(),
        )
        depths = depth_from_ticks(
            tx,
            lookup_join(ticks, affected_pools, [POOL_KEY], "left_semi"),
            tx["pair_reference_ticks"],
        )
        rewritten = tx.replace_keys(name, affected_pools, depths).rows
    require_unique_keys({name: rewritten}, [name])


def _get_priced_hours(priced_blocks: DataFrame) -> DataFrame:
    return priced_blocks.drop(POOL_KEY, "block_number").distinct()


def _build_reference_ticks(
    tx: Transaction, history: Tables, priced_blocks: DataFrame
) -> DataFrame:
    hours_table, ticks_table = REFERENCE_PRICE_TABLES
    concurrently(
        tx.spark,
        lambda: tx.replace(hours_table, _get_priced_hours(priced_blocks)),
        lambda: tx.replace(ticks_table, pair_median_tick(history, priced_blocks)),
    )
    return tx[ticks_table]


def _update_reference_ticks(
    tx: Transaction, priced_blocks: DataFrame, first_hour: int, end: int | None
) -> DataFrame:
    """Recompute reference ticks for pairs that have, or had, a priced swap since ``first_hour``, and return their pools.

    Swaps are read from one hour before ``first_hour``. The priced-hours table is consulted only if a chain reorg
    removed all of a pair's recent swaps; swaps are then read from one hour before that pair's last priced hour.
    """
    hours_table, ticks_table = REFERENCE_PRICE_TABLES
    active_pairs = (
        _replace_hours(tx, hours_table, _get_priced_hours(priced_blocks), first_hour)
        .select(*PAIR_KEY)
        .distinct()
    )
    reorged_pairs = (
        tx[ticks_table]
        .where(col("last_swap_time") >= timestamp_lit(first_hour))
        .select(*PAIR_KEY)
        .subtract(active_pairs)
    )
    earliest_hour = first_hour
    if not reorged_pairs.isEmpty():
        last_hours = (
            tx[hours_table]
            .join(reorged_pairs, list(PAIR_KEY))
            .groupBy(*PAIR_KEY)
            .agg(F.max("hour").alias("hour"))
        )
        earliest_hour = last_hours.agg(
            coalesce(unix_seconds(F.min("hour")), lit(first_hour))
        ).first()[0]
    affected_pairs = tx.set_aside("affected_pairs", active_pairs.union(reorged_pairs))
    recent_chain = _read_chain_since(tx, earliest_hour - HOUR, end)
    pools = lookup_join(tx["pool_keys"], affected_pairs, PAIR_KEY, "left_semi")
    median_ticks = pair_median_tick(
        {
            "blocks": recent_chain["blocks"],
            "swaps": recent_chain["swaps"],
            "pool_keys": pools,
        }
    )
    tx.replace_keys(ticks_table, affected_pairs, median_ticks)
    return pools
