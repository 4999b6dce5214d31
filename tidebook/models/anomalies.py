"""Anomaly detection for swaps, scored against per-pool baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, percentile_approx, sqrt

from tidebook.functions.sides import input_side, input_side_value
from tidebook.operators.joins import salted_lookup_join
from tidebook.operators.ordered import BY_EVENT, last_non_null, with_running_aggregates
from tidebook.session import materialize
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import Tables, enrich_pool_aggregates, with_block_time

ANOMALY_THRESHOLD = 4.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Pseudo-count that shrinks each pool's log-scale variance toward 1, to avoid false positives in pools with few swaps.
_PRIOR_SWAPS = 10
# Relative score increase for each risk factor associated with manipulation.
_RISK_FACTOR_WEIGHTS = {
    "reverted_in_block": 0.5,
    "drained_liquidity": 0.25,
    "liquidity_changed_in_block": 0.25,
}


def _build_swap_features(tables: Tables) -> DataFrame:
    """Compute each swap's log size, log price move, and risk flags for its pool's activity in the same block."""
    swaps = tables["swaps"].select(
        "event_id",
        POOL_KEY,
        "block_number",
        "locker",
        "tick_after",
        input_side().alias("side"),
        input_side_value("delta").alias("amount_in"),
        expr("liquidity_after = 0 AS drained_liquidity"),
    )
    closing_tick = max_by("tick_after", "event_id").over(
        Window.partitionBy("block_number", POOL_KEY)
    )
    updates = tables["position_updates"].where("liquidity_delta != 0")
    update_flags = updates.selectExpr("block_number", POOL_KEY, "TRUE AS updated")
    return (
        with_running_aggregates(
            swaps,
            [POOL_KEY],
            BY_EVENT,
            tick_before=last_non_null("tick_after").before(),
        )
        .withColumn("move_ticks", expr("bigint(tick_after) - tick_before"))
        .withColumn("lasting_ticks", closing_tick.cast("bigint") - col("tick_before"))
        .join(update_flags.distinct(), ["block_number", POOL_KEY], "left")
        .selectExpr(
            "* EXCEPT (tick_after, tick_before, lasting_ticks, updated)",
            "IF(amount_in > 0, log(double(amount_in)), NULL) AS size",
            "IF(move_ticks != 0, log(abs(move_ticks)), NULL) AS move",
            "(4 * abs(lasting_ticks) < abs(move_ticks)) IS TRUE AS reverted_in_block",
            "updated IS TRUE AS liquidity_changed_in_block",
        )
    )


def _compute_pool_baselines(swaps: DataFrame) -> DataFrame:
    """Compute the median and robust standard deviation of swap size and price move per pool and input side."""

    def build_robust_stats(metric: str) -> list[Column]:
        quartiles = percentile_approx(metric, [0.25, 0.5, 0.75], accuracy=1000)
        count = F.count(metric)
        variance = F.pow((quartiles[2] - quartiles[0]) / _NORMAL_IQR, 2)
        stddev = sqrt((count * variance + _PRIOR_SWAPS) / (count + _PRIOR_SWAPS))
        return [quartiles[1].alias(f"usual_{metric}"), stddev.alias(f"{metric}_spread")]

    return swaps.groupBy(POOL_KEY, "side").agg(
        *build_robust_stats("size"), *build_robust_stats("move")
    )


def compute_anomaly_scores(
    tables: Tables, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each swap with a ``score`` for how far its amount and price move exceed its pool's baseline.

    The score combines robust z-scores, which use the median and interquartile range to resist outliers.
    It increases if the price move reverted within the block, the swap drained the liquidity, or the pool's
    liquidity was updated in the same block. ``is_anomaly`` flags scores at or above ``threshold``.
    A pool's first swap has a null ``move_ticks`` and is scored on size only.
    """
    swaps = materialize(with_block_time(_build_swap_features(tables), tables))
    baselines = enrich_pool_aggregates(
        _compute_pool_baselines(swaps), tables, *PAIR_KEY
    )
    z_scores = {
        f"{metric}_score": f"greatest(({metric} - usual_{metric}) / {metric}_spread, 0)"
        for metric in ("size", "move")
    }
    risk_weight_sql = " + ".join(
        f"IF({flag}, {weight}D, 0)" for flag, weight in _RISK_FACTOR_WEIGHTS.items()
    )
    return (
        salted_lookup_join(swaps, baselines, [POOL_KEY, "side"], spread_by=["event_id"])
        .withColumns({name: expr(sql) for name, sql in z_scores.items()})
        .selectExpr(
            "event_id",
            POOL_KEY,
            "block_time",
            "locker",
            "IF(side = 0, token0, token1) AS token_in",
            "amount_in",
            "move_ticks",
            "size_score",
            "move_score",
            *_RISK_FACTOR_WEIGHTS,
            f"hypot(size_score, move_score) * (1 + {risk_weight_sql}) AS score",
        )
        .withColumn("is_anomaly", col("score") >= threshold)
    )
