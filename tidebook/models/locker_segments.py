"""Cluster lockers by trading behaviour to separate routers, arbitrage bots and occasional callers."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tidebook.session import materialize
from tidebook.sources.schemas import POOL_KEY
from tidebook.sources.tables import Tables

logger = logging.getLogger(__name__)

NUM_SEGMENTS = 5
_FEATURES = {
    "log_swaps": "log(swap_count)",
    "log_pools": "log(pool_count)",
    "swaps_per_transaction": "swap_count / transaction_count",
    "token0_share": "token0_swaps / swap_count",
}
# K-means can converge to a poor local optimum. Try up to this many seeds until the unexplained variance is low enough.
_ATTEMPTS = 8
MAX_UNEXPLAINED = 0.5


def build_locker_profiles(tables: Tables) -> DataFrame:
    """Count swaps, pools and transactions per locker and derive the clustering features."""
    return (
        tables["swaps"]
        .groupBy("locker")
        .agg(
            count("*").alias("swap_count"),
            count_distinct(POOL_KEY).alias("pool_count"),
            count_distinct("transaction_hash").alias("transaction_count"),
            expr("count_if(delta0 >= 0) AS token0_swaps"),
        )
        .withColumns({name: expr(sql) for name, sql in _FEATURES.items()})
    )


def _fit_best_kmeans(features_df: DataFrame, total_variance: float) -> KMeansModel:
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(
        k=NUM_SEGMENTS, tol=0, maxIter=300, solver="row", predictionCol="segment"
    )
    models = []
    for seed in range(_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        if models[-1].summary.trainingCost <= MAX_UNEXPLAINED * total_variance:
            return models[-1]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    unexplained = best_model.summary.trainingCost / total_variance
    logger.warning(
        "the best segments leave %.3f of the variance unexplained, over %s",
        unexplained,
        MAX_UNEXPLAINED,
    )
    return best_model


def segment_lockers(tables: Tables) -> DataFrame:
    """Assign each locker to a segment using k-means on standardised features.

    If no model explains at least half of the variance, use the best one and log a warning with the
    unexplained fraction.
    """
    profiles = materialize(build_locker_profiles(tables))
    num_lockers, *stats = profiles.selectExpr(
        "count(*)",
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in _FEATURES
        ),
    ).first()
    scaled_cols = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(_FEATURES, stats)
        if varies
    }
    if scaled_cols:
        features_df = VectorAssembler(
            inputCols=list(scaled_cols), outputCol="features"
        ).transform(profiles.withColumns(scaled_cols))
        segmented = _fit_best_kmeans(
            features_df, total_variance=num_lockers * len(scaled_cols)
        ).transform(features_df)
    else:
        segmented = profiles.withColumn("segment", lit(0))
    return segmented.select(
        "locker", "swap_count", "pool_count", "transaction_count", "segment"
    )
