"""Evaluate the models on held-out data and check for leakage of future data."""

import math
import re
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from tests.support.chain import address
from tests.support.expected_reports import DAY, events, now
from tests.support.rows import (
    Row,
    assert_rows_equal,
    create_input_dfs,
    group,
    collect_rows,
)
from tidebook.models.anomalies import compute_anomaly_scores
from tidebook.models.locker_segments import segment_lockers
from tidebook.models.position_closing import predict_closing_probabilities
from tidebook.models.volatility import forecast_volatility
from tidebook.sources.schemas import POSITION_KEY
from tidebook.sources.tables import Backup, BlockRange, find_first_block_since


@pytest.fixture
def backup(spark, large_dataset):
    return Backup(spark, large_dataset.folder)


def drop_events_since(backup: Backup, cutoff_time: int, table_name: str) -> dict:
    before_cutoff = BlockRange(backup, end=find_first_block_since(backup, cutoff_time))
    return {
        "blocks": backup["blocks"],
        "pool_keys": backup["pool_keys"],
        table_name: before_cutoff[table_name],
    }


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def test_closing_model_ranks_held_out_positions(backup, large_dataset):
    current_time = now(large_dataset.tables)
    expected = []
    for updates in group(
        events(large_dataset.tables, "position_updates"), *POSITION_KEY
    ).values():
        opened_at = updates[0].time
        if (
            updates[0].liquidity_delta > 0
            and current_time - 5 * DAY <= opened_at <= current_time - DAY
        ):
            first_day_liquidity = accumulate(
                update.liquidity_delta
                for update in updates
                if update.time <= opened_at + DAY
            )
            expected.append(
                updates[0].only(
                    *POSITION_KEY,
                    opened_at=opened_at,
                    closed_in_24h=min(first_day_liquidity) <= 0,
                )
            )
    predictions_df = predict_closing_probabilities(backup)
    assert_rows_equal(predictions_df.drop("probability"), expected)

    rows_by_label = group(collect_rows(predictions_df), "closed_in_24h")
    closed_probs, open_probs = (
        [row.probability for row in rows_by_label[label]] for label in (True, False)
    )
    assert min(len(closed_probs), len(open_probs)) >= 100 and all(
        0 <= prob <= 1 for prob in closed_probs + open_probs
    )
    assert area_under_curve(closed_probs, open_probs) >= 0.8


def test_closing_model_does_not_leak_future_events(backup, large_dataset):
    truncated_tables = drop_events_since(
        backup, now(large_dataset.tables) - 4 * DAY, "position_updates"
    )
    expected_df = predict_closing_probabilities(truncated_tables).drop("closed_in_24h")
    assert expected_df.count() > 100
    assert_rows_equal(
        predict_closing_probabilities(backup)
        .drop("closed_in_24h")
        .join(expected_df, list(POSITION_KEY), "left_semi"),
        expected_df,
    )


def test_volatility_forecast_outperforms_naive_baselines(backup, large_dataset):
    today = now(large_dataset.tables) // DAY
    training_labels = []
    expected = []
    priced_swaps = [
        swap for swap in events(large_dataset.tables, "swaps") if swap.liquidity_after
    ]
    for swaps in group(priced_swaps, "token0", "token1").values():
        previous = None
        for day, daily_swaps in group(swaps, "day").items():
            if (
                len(
                    hourly_closes := {
                        swap.hour: swap.tick_after for swap in daily_swaps
                    }
                )
                >= 3
            ):
                actual = math.log1p(
                    math.hypot(*(b - a for a, b in pairwise(hourly_closes.values())))
                )
                if day < today - 3:
                    training_labels.append(actual)
                elif day < today and previous is not None:
                    expected.append(
                        swaps[0].only(
                            "token0",
                            "token1",
                            day=day,
                            actual=actual,
                            previous=previous,
                        )
                    )
                previous = actual
    forecasts_df = forecast_volatility(backup)
    assert_rows_equal(forecasts_df.drop("forecast"), expected)

    actual, previous, forecast = np.array(
        forecasts_df.select("actual", "previous", "forecast").collect()
    ).T
    baseline_error = min(
        np.linalg.norm(actual - previous),
        np.linalg.norm(actual - np.mean(training_labels)),
    )
    assert (
        len(actual) >= 300
        and np.linalg.norm(actual - forecast) <= 0.97 * baseline_error
    )


def test_volatility_forecast_does_not_leak_same_day_data(backup, large_dataset):
    day = now(large_dataset.tables) // DAY - 3
    perturbed_tick_expr = f"IF(block_number >= {find_first_block_since(backup, day * DAY)}, hash(event_id), tick_after) AS tick_after"
    swaps_df = backup["swaps"].selectExpr("* EXCEPT (tick_after)", perturbed_tick_expr)
    perturbed_df = forecast_volatility(
        {
            "blocks": backup["blocks"],
            "pool_keys": backup["pool_keys"],
            "swaps": swaps_df,
        }
    )
    day_filter = f"unix_date(day) = {day}"
    assert_rows_equal(
        perturbed_df.where(day_filter).drop("actual"),
        forecast_volatility(backup).where(day_filter).drop("actual"),
    )


def test_volatility_model_fits_small_training_set(spark, data_root, monkeypatch):
    training_sizes = []
    original_fit = LinearRegression.fit
    monkeypatch.setattr(
        LinearRegression,
        "fit",
        lambda estimator, df: training_sizes.append(df.count())
        or original_fit(estimator, df),
    )
    forecasts = forecast_volatility(Backup(spark, data_root / "sf0.001")).collect()
    assert (
        0 < training_sizes[0] < 10
        and forecasts
        and all(math.isfinite(row.forecast) for row in forecasts)
    )


def test_locker_segmentation_logs_unexplained_variance_above_threshold(
    spark, data_root, monkeypatch, caplog
):
    monkeypatch.setattr("tidebook.models.locker_segments.MAX_UNEXPLAINED", 0.001)
    monkeypatch.setattr("tidebook.models.locker_segments._ATTEMPTS", 2)
    assert segment_lockers(Backup(spark, data_root / "sf0.01")).count() > 0
    assert re.search(r"leave 0\.\d+ of the variance unexplained", caplog.text)


def test_locker_segments_explain_half_of_the_variance(backup, large_dataset):
    lockers = collect_rows(segment_lockers(backup))
    features = []
    swaps_by_locker = group(large_dataset.tables["swaps"], "locker")
    assert sorted(row.locker for row in lockers) == sorted(swaps_by_locker)
    for row in lockers:
        swaps = swaps_by_locker[row.locker]
        pool_count, transaction_count = (
            len({swap[column] for swap in swaps})
            for column in ("pool_key_hash", "transaction_hash")
        )
        assert (row.swap_count, row.pool_count, row.transaction_count) == (
            len(swaps),
            pool_count,
            transaction_count,
        )
        sell_ratio = np.mean([swap.delta0 >= 0 for swap in swaps])
        features.append(
            [
                math.log(len(swaps)),
                math.log(pool_count),
                len(swaps) / transaction_count,
                sell_ratio,
            ]
        )

    scaled_features = (features - np.mean(features, axis=0)) / np.std(features, axis=0)
    segments = np.array([row.segment for row in lockers])
    assert set(segments) <= set(range(5))
    within_cluster_sse = sum(
        (
            (
                scaled_features[segments == segment]
                - scaled_features[segments == segment].mean(axis=0)
            )
            ** 2
        ).sum()
        for segment in set(segments)
    )
    assert within_cluster_sse <= (scaled_features**2).sum() / 2


def test_lockers_with_identical_features_share_a_segment(spark):
    swaps = [
        Row(locker=address(i), pool_key_hash="a", transaction_hash="t", delta0=1)
        for i in range(4)
    ]
    assert {
        row.segment
        for row in segment_lockers(create_input_dfs(spark, swaps=swaps)).collect()
    } == {0}


def test_anomaly_scores_flag_injected_manipulation_against_per_pool_baseline(spark):
    rng, swaps = Random(7), []

    def add_swap(pool: str, block: int, size: float, tick: int) -> int:
        key = Row(
            event_id=block * 2**32 + len(swaps),
            block_number=block,
            pool_key_hash=pool,
            locker=address(1),
        )
        swaps.append(
            Row(
                key,
                delta0=int(size),
                delta1=-int(size),
                tick_after=tick,
                liquidity_after=10**9,
            )
        )
        return key.event_id

    injected_ids = []
    for block in range(500):
        add_swap("small", block, rng.lognormvariate(10, 1), int(rng.gauss(0, 30)))
        add_swap("large", block, rng.lognormvariate(25, 1), int(rng.gauss(0, 90_000)))
        if block == 300:
            # Inject an attack that moves the price and reverts it, using a swap size that is normal in the large pool.
            injected_ids = [
                add_swap("small", block, math.exp(25), 90_000),
                add_swap("small", block, math.exp(25), 0),
            ]
    add_swap("new", 499, math.exp(40), 0)
    blocks = [Row(block_number=block, block_time=block) for block in range(500)]
    pools = [
        Row(pool_key_hash=pool, token0="x", token1="y")
        for pool in ("small", "large", "new")
    ]

    scores = (
        compute_anomaly_scores(
            create_input_dfs(spark, swaps=swaps, blocks=blocks, pool_keys=pools)
        )
        .orderBy("score")
        .collect()
    )
    assert len(scores) == len(swaps)
    assert [row.event_id for row in reversed(scores[-2:])] == injected_ids
    assert (
        scores[-1].reverted_in_block and 2 <= sum(row.is_anomaly for row in scores) <= 4
    )
