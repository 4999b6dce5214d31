"""Predict which new positions will close within 24 hours, to distinguish short-term from long-term liquidity."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, struct, unix_seconds

from tidebook.functions.amounts import FEE_SCALE
from tidebook.functions.times import DAY
from tidebook.operators.joins import lookup_join
from tidebook.operators.ordered import BY_EVENT, running_sum, with_running_aggregates
from tidebook.session import materialize
from tidebook.sources.schemas import POOL_KEY, POSITION_KEY
from tidebook.sources.tables import (
    Tables,
    head_time,
    join_positions_by_pool,
    with_block_time,
)

# Split by position age. The one-day gap prevents leakage: all training labels are known before the scoring period.
_TRAINING_FILTER = f"age > {6 * DAY}"
_SCORING_FILTER = f"age BETWEEN {DAY} AND {5 * DAY}"

# A range this many ticks wide spans a price ratio of over a million and never goes out of range.
_FULL_RANGE_WIDTH = 2**24
# Number of positions at which a locker's or pool's own close rate has the same weight as the base rate.
_TARGET_ENCODING_SMOOTHING = 10

# Features available when the position is opened.
_OPENING_FEATURES = {
    "full_range": f"double(width >= {_FULL_RANGE_WIDTH})",
    "log_width": f"IF(width < {_FULL_RANGE_WIDTH}, log2(width) - 14, 0)",
    "log_width_above_2_percent": f"IF(width < {_FULL_RANGE_WIDTH}, greatest(log2(width) - 14, 0), 0)",
    "single_spacing": "double(width <= tick_spacing)",
    "log_fee": f"log(double(fee) / {FEE_SCALE}D + 1e-6)",
    "only_token0": "double(delta1 <= 0)",
    "only_token1": "double(delta0 <= 0)",
}
_TARGET_ENCODING_KEYS = {"locker_record": "locker", "pool_record": POOL_KEY}


def label_opened_positions(tables: Tables) -> DataFrame:
    """Return the opening deposit, ``age`` and ``closed_in_24h`` label of each position that starts with a deposit."""
    updates = with_running_aggregates(
        with_block_time(tables["position_updates"], tables),
        POSITION_KEY,
        BY_EVENT,
        held=running_sum("liquidity_delta"),
    )
    positions = (
        updates.groupBy(*POSITION_KEY)
        .agg(
            F.min(
                struct("event_id", "block_time", "liquidity_delta", "delta0", "delta1")
            ).alias("first"),
            expr("min(IF(held <= 0, unix_seconds(block_time), NULL)) AS emptied"),
        )
        .where("first.liquidity_delta > 0")
        .withColumn("now", unix_seconds(head_time(tables)))
        .selectExpr(
            *POSITION_KEY,
            "first.block_time AS opened_at",
            f"(emptied <= unix_seconds(first.block_time) + {DAY}) IS TRUE AS closed_in_24h",
            "now - unix_seconds(first.block_time) AS age",
            "bigint(upper_bound) - lower_bound AS width",
            "first.delta0",
            "first.delta1",
        )
    )
    return join_positions_by_pool(
        positions, tables["pool_keys"].select(POOL_KEY, "fee", "tick_spacing"), tables
    )


def _with_features(
    positions: DataFrame, train_df: DataFrame, base_rate: float
) -> DataFrame:
    """Add the feature vector, with leave-one-out target encodings (smoothed log-odds) for locker and pool."""
    own_count = f"int({_TRAINING_FILTER})"
    own_closed = f"int({_TRAINING_FILTER} AND closed_in_24h)"
    for feature, key in _TARGET_ENCODING_KEYS.items():
        counts = train_df.groupBy(key).agg(
            count("*").alias("opened"), count_if("closed_in_24h").alias("closed")
        )
        smoothed_rate = (
            f"(coalesce(closed, 0) - {own_closed} + {_TARGET_ENCODING_SMOOTHING * base_rate}D)"
            f" / (coalesce(opened, 0) - {own_count} + {_TARGET_ENCODING_SMOOTHING})"
        )
        positions = lookup_join(positions, counts, [key], "left").selectExpr(
            "* EXCEPT (opened, closed)",
            f"log({smoothed_rate} / (1 - {smoothed_rate})) AS {feature}",
        )
    features_df = positions.withColumns(
        {name: expr(sql) for name, sql in _OPENING_FEATURES.items()}
    )
    return VectorAssembler(
        inputCols=[*_OPENING_FEATURES, *_TARGET_ENCODING_KEYS], outputCol="features"
    ).transform(features_df)


def predict_closing_probabilities(tables: Tables) -> DataFrame:
    """Score positions opened one to five days ago with a logistic regression trained on those over six days old.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    positions = materialize(
        label_opened_positions(tables).where(f"{_TRAINING_FILTER} OR {_SCORING_FILTER}")
    )
    train_df = positions.where(_TRAINING_FILTER)
    scoring_df = positions.where(_SCORING_FILTER)
    num_examples, num_closed = train_df.agg(
        count("*"), count_if("closed_in_24h")
    ).first()
    base_rate = (num_closed + 1) / (num_examples + 2)
    if 0 < num_closed < num_examples:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=2 / num_examples,
            tol=1e-3,
            predictionCol="probability",
        )
        features_df = _with_features(train_df, train_df, base_rate)
        labelled_df = features_df.selectExpr(
            "features", "double(closed_in_24h) AS label"
        )
        scoring_df = estimator.fit(materialize(labelled_df)).transform(
            _with_features(scoring_df, train_df, base_rate)
        )
    else:
        scoring_df = scoring_df.withColumn("probability", lit(base_rate))
    return scoring_df.select(*POSITION_KEY, "opened_at", "closed_in_24h", "probability")
