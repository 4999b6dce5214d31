"""Skew-resistant join and union helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tidebook.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. The sample affects only partitioning, not results.
_SKEW_SAMPLE_FRACTION = 0.02
MAX_BROADCAST_BYTES = 16 * 2**20
SALT_COLUMN = "_salt"


def _key_hash_sql(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"_{base_name}")
        if base_name in map(str.lower, df.columns)
        else base_name
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Neither side's size is known up front, so Spark broadcasts only what it measures to be small. Otherwise
    it splits the skewed partitions, but only if the join has its own shuffles, rather than sharing
    them with an adjacent aggregation on the same key. Adding the key's hash to the join keys
    forces separate shuffles. The key columns must have the same types on both sides.
    """
    hash_column = unique_column_name(df, "_key_hash")
    hash_expr = f"{_key_hash_sql(on)} AS {hash_column}"
    return (
        df.selectExpr("*", hash_expr)
        .join(lookup_df.selectExpr("*", hash_expr), [hash_column, *on], how)
        .drop(hash_column)
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` for the largest inputs, salting hot keys before partitions become oversized.

    Unless ``lookup_df`` is small enough to broadcast, keys that would fill more than half a partition
    are detected first. Their rows are spread over as many salts as needed by hashing the ``spread_by``
    columns, and only their rows in ``lookup_df`` are replicated. Detection needs an extra scan of the
    key columns of ``df``; if that is expensive, pass their source table as ``census``.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    return join_with_salts(
        df,
        lookup_df,
        on,
        spread_by,
        hot_key_salts(df if census is None else census, on),
        how,
    )


def join_with_salts(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    salt_counts: dict[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join as in :func:`salted_lookup_join`, using ``salt_counts`` precomputed by :func:`hot_key_salts`."""
    if not salt_counts:
        return lookup_join(df, lookup_df, on, how)
    return lookup_join(
        *salt_join_inputs(df, lookup_df, on, spread_by, salt_counts),
        [*on, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    salt_counts: dict[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Salt the inputs of :func:`join_with_salts`: assign each ``df`` row one salt and replicate lookup rows per salt."""
    count_expr = salt_count_sql(on, salt_counts)
    salted_df = df.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {count_expr}) AS {SALT_COLUMN}"
    )
    return salted_df, lookup_df.selectExpr(
        "*", f"explode(sequence(0, {count_expr} - 1)) AS {SALT_COLUMN}"
    )


def salt_count_sql(on: Sequence[str], salt_counts: dict[int, int]) -> str:
    """Return SQL for the number of salts that :func:`hot_key_salts` assigned to a row's key."""
    cases = " ".join(
        f"WHEN {key_hash}L THEN {count}" for key_hash, count in salt_counts.items()
    )
    return f"CASE {_key_hash_sql(on)} {cases} ELSE 1 END" if salt_counts else "1"


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, for rows so wide that avoiding a shuffle justifies an extra scan of ``lookup_df``.

    The lookup table is broadcast if its measured size is at most ``MAX_BROADCAST_BYTES`` and the
    session allows broadcasts. It is read twice, so it should already be written to storage.
    """
    if (
        is_auto_broadcast_enabled(df.sparkSession)
        and _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    ):
        measured_bytes = lookup_df.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        if measured_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(lookup_df), list(on), how)
    return lookup_join(df, lookup_df, on, how)


def is_auto_broadcast_enabled(spark: SparkSession) -> bool:
    return spark._jconf.autoBroadcastJoinThreshold() >= 0


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def hot_key_salts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, sized so that each salt fills an eighth of a partition.

    A hot key fills over half a partition, so there are fewer than twice as many hot keys as partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.select(*on).sample(_SKEW_SAMPLE_FRACTION, seed=0)
    key_counts = sample.groupBy(expr(f"{_key_hash_sql(on)} AS key_hash")).count()
    partitions_filled = (
        num_partitions * col("count") / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = key_counts.select("key_hash", partitions_filled.alias("filled")).where(
        "filled > 0.5"
    )
    return {
        key_hash: math.ceil(8 * fill_ratio)
        for key_hash, fill_ratio in hot_keys.collect()
    }


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
