"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

from tests.support.expected_reports import events, swap_flows
from tests.support.rows import Row, group, collect_rows
from tidebook.analytics.sketches import heavy_traders
from tidebook.queries import reports


def test_daily_activity(spark, large_dataset):
    swaps = events(large_dataset.tables, "swaps")
    daily_swaps = dict(
        group(
            [*swaps, *(Row(swap, pool_key_hash="all") for swap in swaps)],
            "pool_key_hash",
            "day",
        )
    )
    rows = collect_rows(reports.approx_daily_activity(spark, large_dataset.folder))
    assert {(row.scope, row.day): row.swap_count for row in rows} == {
        key: len(group_rows) for key, group_rows in daily_swaps.items()
    }

    metrics = {
        "transactions": ("transaction_hash", 1),
        "lockers": ("locker", 1),
        "lockers_7d": ("locker", 7),
    }
    for name, (column, window_days) in metrics.items():
        num_within_tolerance = 0
        for row in rows:
            exact = len(
                {
                    swap[column]
                    for days_ago in range(window_days)
                    for swap in daily_swaps.get((row.scope, row.day - days_ago), [])
                }
            )
            assert row[name] >= 1 and abs(row[name] - exact) <= max(0.15 * exact, 3)
            num_within_tolerance += abs(row[name] - exact) <= max(0.05 * exact, 1)
        assert num_within_tolerance >= 0.99 * len(rows)


def test_swap_size_quantiles(spark, large_dataset):
    inputs_by_token = group(
        (flow for flow in swap_flows(large_dataset.tables) if flow.volume > 0), "token"
    )
    rows = collect_rows(reports.approx_swap_size_quantiles(spark, large_dataset.folder))
    assert sorted(row.token for row in rows) == sorted(inputs_by_token)
    for row in rows:
        sizes = sorted(flow.volume for flow in inputs_by_token[row.token])
        assert (row.swap_count, row.max_input) == (len(sizes), sizes[-1])
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = max(math.floor((quantile - 0.001) * len(sizes)), 1)
            max_rank = min(math.ceil((quantile + 0.001) * len(sizes)) + 1, len(sizes))
            assert (
                sizes[min_rank - 1] * (1 - 1e-9)
                <= estimate
                <= sizes[max_rank - 1] * (1 + 1e-9)
            )


def assert_heavy_traders(result_df, exact_counts: dict[tuple[str, str], int]) -> None:
    rows = result_df.collect()
    total_swaps = sum(exact_counts.values())
    estimates = {(row.locker, row.pool_key_hash): row.estimated_swaps for row in rows}
    assert len(estimates) == len(rows) and {row.total_swaps for row in rows} == {
        total_swaps
    }
    assert {
        trader for trader, count in exact_counts.items() if count >= 0.001 * total_swaps
    } <= estimates.keys()
    for trader, estimate in estimates.items():
        assert (
            exact_counts[trader] >= 0.0008 * total_swaps
            and abs(estimate - exact_counts[trader]) <= 0.0002 * total_swaps
        )


def test_heavy_traders(spark, large_dataset):
    exact_counts = Counter(
        (swap.locker, swap.pool_key_hash) for swap in large_dataset.tables["swaps"]
    )
    assert_heavy_traders(
        reports.approx_heavy_traders(spark, large_dataset.folder), exact_counts
    )


def test_heavy_traders_with_long_tail_distribution(spark):
    locker_expr = (
        "string(IF(id % 2 = 0, -id, floor(sqrt(pmod(hash(id), 400000))))) AS locker"
    )
    swaps_df = spark.range(1_000_000, numPartitions=4).selectExpr(
        locker_expr, "'pool' AS pool_key_hash"
    )
    exact_counts = Counter(
        (locker, "pool") for locker in swaps_df.toArrow()["locker"].to_pylist()
    )
    assert_heavy_traders(heavy_traders({"swaps": swaps_df}), exact_counts)
