"""Reports and models over the stored event tables of a backup or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics import (
    audits,
    depth,
    exposure,
    market,
    networks,
    oracle,
    pools,
    positions,
    quotes,
    rollups,
    sketches,
    ticks,
    trades,
    twamm,
)
from tidebook.ingest.pools import pack_pool_keys
from tidebook.models.anomalies import compute_anomaly_scores
from tidebook.models.locker_segments import segment_lockers
from tidebook.models.position_closing import predict_closing_probabilities
from tidebook.models.volatility import forecast_volatility
from tidebook.session import new_scratch_path
from tidebook.sources.tables import open_tables
from tidebook.sources.warehouse import PoolWarehouse


def pool_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current price, tick and active liquidity of every pool."""
    return pools.pool_states(open_tables(spark, folder))


def pool_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of each pool immediately after each of its events."""
    return pools.pool_state_history(open_tables(spark, folder))


def latest_pool_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Write swaps and pool keys bucketed by pool, then read each pool's latest swap without a shuffle."""
    warehouse = PoolWarehouse.write(
        open_tables(spark, folder), new_scratch_path(spark, "warehouse"), ["swaps"]
    )
    return warehouse.by_pool(pools.latest_swaps)


def pool_config_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Return every pool key in the packed format used by contract calls."""
    return pack_pool_keys(open_tables(spark, folder)["pool_keys"])


def tick_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Return net and total liquidity at each tick where a pool's liquidity changes."""
    return ticks.tick_liquidity(open_tables(spark, folder))


def liquidity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's liquidity curve."""
    return ticks.liquidity_segments(ticks.tick_liquidity(open_tables(spark, folder)))


def twamm_pool_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sale rates of every pool with TWAMM orders."""
    return twamm.twamm_pool_states(open_tables(spark, folder))


def twamm_sale_rate_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return all past and scheduled sale rate changes for each pool."""
    return twamm.sale_rate_schedule(open_tables(spark, folder))


def twamm_future_sale_rate_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending sale rate changes for each pool."""
    return twamm.future_sale_rate_deltas(open_tables(spark, folder))


def twamm_order_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sold and remaining amounts of each TWAMM order."""
    return twamm.order_progress(open_tables(spark, folder))


def oracle_pool_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot timestamp for each oracle pool."""
    return oracle.oracle_pool_states(open_tables(spark, folder))


def oracle_hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the oracle's time-weighted mean tick and liquidity by token and hour."""
    return oracle.hourly_averages(open_tables(spark, folder))


def hourly_volume_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate swap volume and fees by pool, hour and input token."""
    return rollups.hourly_volume_by_token(open_tables(spark, folder))


def hourly_revenue_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate protocol revenue by pool, hour and token."""
    return rollups.hourly_revenue_by_token(open_tables(spark, folder))


def hourly_price_data(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly volume-weighted average price (VWAP) of every pair."""
    return rollups.hourly_price_data(open_tables(spark, folder))


def hourly_tvl_delta_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly change in total value locked (TVL) by pool and token."""
    return rollups.hourly_tvl_delta_by_token(open_tables(spark, folder))


def daily_pool_tvl(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's end-of-day TVL in token amounts."""
    return rollups.daily_pool_tvl(open_tables(spark, folder))


def token_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate exchange-wide volume, fees and revenue by token and day."""
    return rollups.token_daily_stats(open_tables(spark, folder))


def rolling_24h_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pool's volume and fees over a rolling 24-hour window."""
    return rollups.rolling_24h_volume(open_tables(spark, folder))


def last_24h_pool_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's volume, fees and deposits for the last 24 hours, along with its TVL."""
    return market.last_24h_pool_stats(open_tables(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven-day realized volatility of every pair."""
    return market.realized_volatility(open_tables(spark, folder))


def pool_fee_apr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pool's fee APR, annualized from the last 24 hours."""
    return market.pool_fee_apr(open_tables(spark, folder))


def top_pools_by_token(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five pools by trading volume for each token."""
    return market.top_pools_by_token(open_tables(spark, folder))


def hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute OHLC candles by pool and hour."""
    return market.hourly_candles(open_tables(spark, folder))


def cross_pool_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price spread across each pair's pools at the end of each trading hour."""
    return market.cross_pool_spread(open_tables(spark, folder))


def pair_median_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's reference price: the median tick over its last hour of trading."""
    return depth.pair_median_tick(open_tables(spark, folder))


def market_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pool's market depth in tokens within 41 bands around the reference price."""
    return depth.market_depth(open_tables(spark, folder))


def swap_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each swap's price impact and the pool's price five minutes and one hour later."""
    return trades.swap_markouts(open_tables(spark, folder))


def swap_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's swap route through the pools."""
    return trades.swap_routes(open_tables(spark, folder))


def arbitrage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose swaps produce only net token outflows from the pools, with their profit."""
    return trades.arbitrage_transactions(open_tables(spark, folder))


def sandwich_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find swaps that were front-run and back-run by another locker, with that locker's profit."""
    return trades.sandwich_attacks(open_tables(spark, folder))


def jit_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Find just-in-time liquidity that was added for a few swaps and removed in the same block."""
    return trades.jit_liquidity(open_tables(spark, folder))


def position_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return every position's liquidity, deposits, withdrawals, fees and holder."""
    return positions.position_balances(open_tables(spark, folder))


def position_ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holders of each position token with their ownership intervals."""
    return positions.ownership_history(open_tables(spark, folder))


def position_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each position's value, including fees, with the value of holding the deposited tokens."""
    return positions.position_returns(open_tables(spark, folder))


def wallet_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wallet's token holdings across its open positions."""
    return positions.wallet_portfolios(open_tables(spark, folder))


def fees_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate collected fees by the wallet that held the position at collection time."""
    return positions.fees_by_holder(open_tables(spark, folder))


def provider_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute liquidity provider retention, with cohorts defined by first active day."""
    return positions.cohort_retention(open_tables(spark, folder))


def position_time_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each position was open and how long the price was within its range."""
    return exposure.time_in_range(open_tables(spark, folder))


def position_fee_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each position's share of the swap fees."""
    return exposure.fee_attribution(open_tables(spark, folder))


def event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all stored events into a single timeline."""
    return audits.event_timeline(open_tables(spark, folder))


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run seven integrity checks on a backup's keys, ordering and completeness."""
    return audits.integrity_audit(open_tables(spark, folder))


def liquidity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the liquidity reported by swaps and the position history."""
    return audits.liquidity_reconciliation(open_tables(spark, folder))


def twamm_rate_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the sale rates reported by executions and the order history."""
    return audits.sale_rate_reconciliation(open_tables(spark, folder))


def token_prices_in_native(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price of every reachable token, denominated in the native token."""
    return networks.token_prices_in_native(open_tables(spark, folder))


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets connected by position token transfers."""
    return networks.wallet_clusters(open_tables(spark, folder))


def token_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each token's centrality in the trade graph."""
    return networks.token_centrality(open_tables(spark, folder))


def approx_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of transactions and lockers by pool and day."""
    return sketches.daily_activity(open_tables(spark, folder))


def approx_swap_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail quantiles of swap size by input token."""
    return sketches.swap_size_quantiles(open_tables(spark, folder))


def approx_heavy_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: (locker, pool) combinations that account for at least 0.1% of all swaps."""
    return sketches.heavy_traders(open_tables(spark, folder))


def position_close_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recent position is closed within a day."""
    return predict_closing_probabilities(open_tables(spark, folder))


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return model forecasts of each pair's daily volatility alongside the actual values."""
    return forecast_volatility(open_tables(spark, folder))


def locker_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster lockers into at most five segments by trading behaviour."""
    return segment_lockers(open_tables(spark, folder))


def swap_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each swap by its deviation from its pool's typical swap sizes and price moves."""
    return compute_anomaly_scores(open_tables(spark, folder))


def pool_price_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's latest swap, falling back to its initialization, and the staleness of its price."""
    return pools.price_ages(open_tables(spark, folder))


def block_pair_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net traded amounts by block and pair. Hourly prices are derived from these."""
    return rollups.block_pair_deltas(open_tables(spark, folder))


def hourly_tvl_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each pool's hourly TVL changes by event type."""
    return rollups.hourly_tvl_flows(open_tables(spark, folder))


def sandwich_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sandwich attack rates between MEV-resist pools and pools with other extensions."""
    return trades.sandwich_exposure(open_tables(spark, folder))


def swap_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quote three trade sizes for each pair, both through its best pool and split across its pools."""
    return quotes.swap_quotes(open_tables(spark, folder))


def twamm_execution_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each TWAMM order's execution price with its pool's mean price while the order was active."""
    return twamm.execution_quality(open_tables(spark, folder, whole_dump=True))
