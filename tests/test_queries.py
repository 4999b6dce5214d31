"""Compare every exact query with its plain SQL or row-by-row Python reference implementation."""

import math
from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest

from tests.support import expected_reports, expected_streams
from tests.support.rows import assert_rows_equal, group, collect_rows
from tidebook.queries import catalog, jobs, live, raw, reports

SQL_REFERENCE_QUERIES = {
    raw.message_route: ("ingest", "classified_messages"),
    raw.reorg_resolve: ("ingest", "resolved_reorgs"),
    live.stream_locker_sessions: ("streaming", "locker_sessions"),
    live.stream_price_alerts: ("streaming", "price_alerts"),
    reports.arbitrage_transactions: ("analytics", "arbitrage_transactions"),
    reports.block_pair_deltas: ("analytics", "block_pair_deltas"),
    reports.cross_pool_spread: ("analytics", "cross_pool_spread"),
    reports.event_keys: ("analytics", "event_timeline"),
    reports.fees_by_holder: ("analytics", "fees_by_holder"),
    reports.hourly_candles: ("analytics", "hourly_candles"),
    reports.jit_liquidity: ("analytics", "jit_liquidity"),
    reports.latest_pool_swaps: ("analytics", "latest_swaps"),
    reports.liquidity_reconciliation: ("analytics", "liquidity_reconciliation"),
    reports.liquidity_segments: ("analytics", "liquidity_segments"),
    reports.oracle_pool_states: ("analytics", "oracle_pool_states"),
    reports.pair_median_tick: ("analytics", "pair_median_tick"),
    reports.pool_price_ages: ("analytics", "price_ages"),
    reports.pool_state_history: ("analytics", "pool_state_history"),
    reports.pool_states: ("analytics", "pool_states"),
    reports.position_balances: ("analytics", "position_balances"),
    reports.position_fee_attribution: ("analytics", "fee_attribution"),
    reports.position_ownership_history: ("analytics", "ownership_history"),
    reports.position_time_in_range: ("analytics", "time_in_range"),
    reports.provider_cohort_retention: ("analytics", "cohort_retention"),
    reports.sandwich_attacks: ("analytics", "sandwich_attacks"),
    reports.store_integrity_audit: ("analytics", "integrity_audit"),
    reports.swap_markouts: ("analytics", "swap_markouts"),
    reports.swap_routes: ("analytics", "swap_routes"),
    reports.tick_liquidity: ("analytics", "tick_liquidity"),
    reports.top_pools_by_token: ("analytics", "top_pools_by_token"),
    reports.twamm_future_sale_rate_deltas: ("analytics", "future_sale_rate_deltas"),
    reports.twamm_pool_states: ("analytics", "twamm_pool_states"),
    reports.twamm_rate_reconciliation: ("analytics", "sale_rate_reconciliation"),
    reports.twamm_sale_rate_deltas: ("analytics", "sale_rate_schedule"),
}

# Error bounds for these queries are tested in test_sketches.py and test_models.py.
APPROXIMATE_QUERIES = {
    reports.approx_daily_activity,
    reports.approx_heavy_traders,
    reports.approx_swap_size_quantiles,
    reports.locker_segments,
    reports.position_close_model,
    reports.swap_anomaly_scores,
    reports.volatility_forecast,
}

PYTHON_REFERENCE_QUERIES = [
    query
    for query in catalog().values()
    if query not in {*SQL_REFERENCE_QUERIES, *APPROXIMATE_QUERIES, jobs.monitor_indexer}
]

SCHEMAS = ConfigParser()
SCHEMAS.read(Path(__file__).parent / "support" / "result_schemas.ini")


class QueryResult(list):
    """The collected rows of a query, along with its column names and data types."""

    def __init__(self, rows) -> None:
        super().__init__(collect_rows(rows))
        self.columns = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def result_of(request, spark, without_broadcasts, dataset):
    """Yield a function that returns a query's result.

    The selected queries run concurrently because a single query leaves most cores idle. Generated tables are
    queried with broadcast joins disabled, so every query is tested with both broadcast and shuffle join plans.
    """
    session = spark if dataset.is_sample() else without_broadcasts
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        query: thread_pool.submit(
            lambda query_fn: QueryResult(query_fn(session, dataset.folder)), query
        )
        for query in dict.fromkeys(case["query"] for case in cases)
    }
    yield lambda query: futures[query].result()
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", PYTHON_REFERENCE_QUERIES, ids=name_of)
def test_matches_python_reference(result_of, dataset, query):
    reference_fn = getattr(expected_reports, name_of(query), None) or getattr(
        expected_streams, name_of(query)
    )
    # Market depth needs a tolerance because it rounds floating-point sums down to whole units.
    assert_rows_equal(
        result_of(query),
        reference_fn(dataset.tables),
        absolute=float(query is reports.market_depth),
    )


@pytest.mark.parametrize(
    "query", [catalog()[name] for name in SCHEMAS.sections()], ids=name_of
)
def test_has_declared_schema_and_unique_key(result_of, query):
    rows = result_of(query)
    expected_schema = SCHEMAS[name_of(query)]
    assert rows.columns == expected_schema["columns"].replace("\n", " ")
    assert len(group(rows, *expected_schema["key"].split(", "))) == len(rows)


@pytest.mark.parametrize("query", [jobs.monitor_indexer], ids=name_of)
def test_run_log_records_every_delivery_with_consistent_timings(
    result_of, dataset, query
):
    rows = result_of(query)
    deliveries = [
        row.only("seq", "block_number", "block_time", "routed_logs") for row in rows
    ]
    assert_rows_equal(deliveries, expected_streams.logged_deliveries(dataset.tables))
    batches = group(
        rows, "batch_id", "committed_at", "batch_ms", "operational_ms", "batch_logs"
    )
    assert len(batches) == len(group(rows, "batch_id")) >= min(len(rows), 2)
    assert all(
        key[-1] == sum(row.routed_logs for row in batch_rows)
        for key, batch_rows in batches.items()
    )
    for runs in (batches, group(rows, "refresh_id", "published_at", "refresh_ms")):
        assert sorted(runs) == sorted(runs, key=lambda run: run[1]) and all(
            run[2] > 0 for run in runs
        )
    for row in rows:
        assert row.lag_ms == math.floor(1000 * (row.committed_at - row.block_time))
        assert (
            row.committed_at <= row.published_at
            and 0 < (row.operational_ms or 1) <= row.batch_ms
        )


@pytest.mark.parametrize("query", sorted(APPROXIMATE_QUERIES, key=name_of), ids=name_of)
def test_estimates_are_finite_with_no_unexpected_nulls(result_of, query):
    rows = result_of(query)
    values = [value for row in rows for value in row.values()]
    # The only expected null is move_ticks for each pool's first swap, whose price change is unknown.
    expected_null_count = (
        len(group(rows, "pool_key_hash")) if query is reports.swap_anomaly_scores else 0
    )
    assert [column for row in rows for column in row if row[column] is None] == [
        "move_ticks"
    ] * expected_null_count
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
