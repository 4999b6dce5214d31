"""Forecast each pair's daily volatility from its history, to help choose position range widths."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, lag, lit, log, max_by

from tidebook.analytics.market import priced_swaps
from tidebook.functions.times import to_utc_date
from tidebook.session import materialize
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY
from tidebook.sources.tables import Tables, enrich_pool_aggregates, head_time, with_hour

TEST_DAYS = 3
_FEATURES = [
    "surprise",
    "recent_surprise",
    "level",
    "thin_level",
    "thinness",
    "activity_surprise",
    "activity",
]
# Ridge penalty in equivalent training examples: smaller training sets shrink forecasts more toward the pair's mean.
_RIDGE_PRIOR_WEIGHT = 20


def compute_daily_volatility(tables: Tables) -> DataFrame:
    """Compute daily volatility per pair as ``actual``: ``log1p(sqrt(sum(move^2)))`` over hourly closing tick moves.

    Days with fewer than three hourly closes are excluded.
    """
    intraday_window = Window.partitionBy(*PAIR_KEY, "day").orderBy("hour")
    pool_closes = (
        with_hour(priced_swaps(tables), tables)
        .groupBy(POOL_KEY, "hour")
        .agg(
            max_by("tick_after", "event_id").alias("close"),
            F.max("event_id").alias("event_id"),
        )
    )
    return (
        enrich_pool_aggregates(pool_closes, tables, *PAIR_KEY)
        .groupBy(*PAIR_KEY, "hour")
        .agg(max_by("close", "event_id").cast("double").alias("close"))
        .withColumn("day", to_utc_date("hour"))
        .repartition(*PAIR_KEY)
        .withColumn("move", col("close") - lag("close").over(intraday_window))
        .groupBy(*PAIR_KEY, "day")
        .agg(
            count("*").alias("closes"), expr("log1p(sqrt(sum(move * move))) AS actual")
        )
        .where("closes >= 3")
    )


def _with_history_features(daily_df: DataFrame) -> DataFrame:
    """Add lag and rolling features and the label. Each pair's first day has no history and is dropped."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("day")
    history_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = pair_window.rowsBetween(-3, -1)
    return (
        daily_df.withColumns(
            {
                "previous": lag("actual").over(pair_window),
                "level": avg("actual").over(history_window),
                "recent_level": avg("actual").over(recent_window),
                "days_seen": count("*").over(history_window),
                "activity": avg(log("closes")).over(history_window),
                "last_activity": lag(log("closes")).over(pair_window),
            }
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "*",
            "previous - level AS surprise",
            "recent_level - level AS recent_surprise",
            "last_activity - activity AS activity_surprise",
            "1 / days_seen AS thinness",
            "level / days_seen AS thin_level",
            "actual - level AS label",
        )
    )


def forecast_volatility(tables: Tables) -> DataFrame:
    """Forecast volatility for the three days before the head block's date, training on all earlier days.

    Each forecast is the pair's historical mean plus a ridge regression correction. The model learns how much
    of the latest deviation from the mean persists and how far to shrink a short history toward the average.
    """
    features_df = _with_history_features(compute_daily_volatility(tables)).withColumn(
        "age", datediff(to_utc_date(head_time(tables)), "day")
    )
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        materialize(features_df)
    )
    train_df = features_df.where(col("age") > TEST_DAYS)
    test_df = features_df.where(col("age").between(1, TEST_DAYS))
    if train_count := train_df.count():
        test_df = (
            LinearRegression(
                regParam=_RIDGE_PRIOR_WEIGHT / train_count, solver="normal"
            )
            .fit(train_df)
            .transform(test_df)
        )
    else:
        test_df = test_df.withColumn("prediction", lit(0.0))
    return test_df.selectExpr(
        *PAIR_KEY,
        "day",
        "actual",
        "previous",
        "greatest(level + prediction, 0) AS forecast",
    )
