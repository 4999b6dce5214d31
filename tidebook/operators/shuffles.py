"""Helpers for reducing shuffle size.

Most of an event's bytes are hex hashes and addresses, which shuffle compression shrinks only when they repeat
within a few kilobytes. These helpers encode them as binary and sort rows so that repeated values are adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidebook.operators.joins import unique_column_name
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY

# ID of the Spark partition that holds a row. Grouping by keys that include it needs no shuffle.
SHARD_COLUMN = "shard"
POOL_AND_TOKEN_COLUMNS = (POOL_KEY, *PAIR_KEY, "token")

# Spark sizes tasks by compressed bytes, which for compact rows gives more rows than an aggregation can hold in memory.
MAX_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 20_000


def pack(text: str) -> str:
    """Return SQL that encodes any string as binary, halving lower-case ``0x`` hex. Preserves equality but not order."""
    bytes_expr = f"unhex(substring({text}, 3))"
    is_hex = f"startswith({text}, '0x') AND {text} = {to_hex_sql(bytes_expr)}"
    return f"IF({is_hex}, concat(X'00', {bytes_expr}), concat(X'01', binary({text})))"


def unpack(value: str) -> str:
    """Return SQL that decodes a value encoded by :func:`pack`."""
    bytes_expr = f"substring({value}, 2)"
    return f"IF(substring({value}, 1, 1) = X'00', {to_hex_sql(bytes_expr)}, string({bytes_expr}))"


def to_hex_sql(bytes_expr: str) -> str:
    return f"concat('0x', lower(hex({bytes_expr})))"


def pack_columns(
    df: DataFrame, columns: Collection[str] = POOL_AND_TOKEN_COLUMNS
) -> DataFrame:
    """Apply :func:`pack` to the given columns, skipping any that are not in ``df``."""
    return _transform_columns(df, columns, pack)


def unpack_columns(
    df: DataFrame, columns: Collection[str] = POOL_AND_TOKEN_COLUMNS
) -> DataFrame:
    """Decode columns encoded by :func:`pack_columns`."""
    return _transform_columns(df, columns, unpack)


def _transform_columns(
    df: DataFrame, columns: Collection[str], build_sql: Callable[[str], str]
) -> DataFrame:
    return df.withColumns(
        {name: expr(build_sql(f"`{name}`")) for name in df.columns if name in columns}
    )


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def sort_for_shuffle(df: DataFrame, *by: str) -> DataFrame:
    """Sort within partitions so that repeated keys compress well in the next shuffle."""
    # Spark eliminates sorts that do not affect the result; the no-op explode acts as an optimizer barrier.
    barrier_column = unique_column_name(df, "_once")
    return (
        df.sortWithinPartitions(*by)
        .selectExpr("*", f"explode(array(0)) AS {barrier_column}")
        .drop(barrier_column)
    )


def estimate_rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Estimate how many rows each task should aggregate to use all cores without spilling."""
    return min(
        MAX_ROWS_PER_TASK,
        max(
            _MIN_ROWS_PER_TASK,
            math.ceil(row_count / spark.sparkContext.defaultParallelism),
        ),
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    return max(1, math.ceil(row_count / estimate_rows_per_task(spark, row_count)))
