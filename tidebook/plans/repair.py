"""Reconcile the hourly rollups with their source events and rewrite only the days that have drifted.

A periodic refresh never revisits older hours, so errors in them persist: after a backlog was synced without a
refresh, after an upsert kept the rows of orphaned events, or after a formula has changed. Facts and rollups are both
partitioned by day, so a check reads only the requested days and a repair overwrites individual partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tidebook.analytics.ledger import open_ledger
from tidebook.functions.times import to_utc_date
from tidebook.operators.joins import union_all
from tidebook.operators.shuffles import pack_columns, estimate_task_count
from tidebook.plans.analytical import (
    ROLLUP_QUERIES,
    TVL_ROLLUP,
    build_rollup_from_ledger,
    apply_tvl_deltas,
)
from tidebook.session import concurrently, write_scratch
from tidebook.sources.schemas import PAIR_KEY, POOL_KEY, ROLLUP_TABLES
from tidebook.sources.store import Transaction, Version
from tidebook.sources.tables import Tables

ROLLUP_FACTS = (
    "swaps",
    "position_updates",
    "position_fees_collected",
    "fees_accumulated",
)
DRIFT_CONDITION = "missing_rows + stale_rows + wrong_rows > 0"


def detect_rollup_drift(
    version: Version, days: Collection[date] | None = None
) -> DataFrame:
    """Compare the rollups with their source events for the given UTC days (default: all) without modifying the store.

    For each ``rollup_name`` and ``day``, every key is counted in one of ``intact_rows`` (matching), ``missing_rows``
    (not stored), ``stale_rows`` (no source events) or ``wrong_rows`` (mismatched or duplicated).
    """
    with _recompute_rollups(version, days, write_scratch) as recomputed:
        drift_dfs = (
            _compute_drift(name, _read_day_partitions(version, name, days), df)
            for name, df in recomputed.items()
        )
        return write_scratch(union_all(*drift_dfs))


def repair_rollups(tx: Transaction, days: Collection[date] | None = None) -> DataFrame:
    """Overwrite the drifted partitions and return the drift report (see :func:`detect_rollup_drift`).

    Total TVL is updated immediately, and statistics derived from the rollups are updated on the next refresh.
    ``days`` is rejected if a rollup was never built, since later refreshes would treat the partial rollup as complete.
    """
    if days is not None and (
        missing_rollups := [name for name in ROLLUP_TABLES if name not in tx]
    ):
        raise ValueError(
            f"{', '.join(missing_rollups)} must first be built for all days"
        )
    previous_version = tx.frozen()
    with _recompute_rollups(
        tx, days, partial(tx.set_aside, "swap_totals")
    ) as recomputed:
        staged_rollups = concurrently(
            tx.spark, *(partial(tx.stage, name, df) for name, df in recomputed.items())
        )
    drift_dfs = (
        _compute_drift(
            staged.name,
            _read_day_partitions(previous_version, staged.name, days),
            staged.rows,
        )
        for staged in staged_rollups
    )
    drift_report = write_scratch(union_all(*drift_dfs))
    drifted_partitions = (
        drift_report.where(DRIFT_CONDITION)
        .selectExpr("rollup_name", "string(day)")
        .collect()
    )
    for rollup in staged_rollups:
        partitions = {day for name, day in drifted_partitions if name == rollup.name}
        repaired_rollup = replace(
            rollup,
            parts=[part for part in rollup.parts if part.partition in partitions],
        )
        tx.overwrite(rollup.name, partitions, repaired_rollup)
        if rollup.name == TVL_ROLLUP and partitions:
            apply_tvl_deltas(
                tx,
                previous_version.read_partitions(TVL_ROLLUP, partitions),
                repaired_rollup.rows,
            )
    return drift_report


def _read_day_partitions(
    version: Version, name: str, days: Collection[date] | None
) -> DataFrame:
    return (
        version[name]
        if days is None
        else version.read_partitions(name, {day.isoformat() for day in days})
    )


def _read_chain_for_days(version: Version, days: Collection[date]) -> Tables:
    """Read the rollup inputs for ``days``. A backup read in place is unpartitioned, so a block range prunes its row groups."""
    blocks = _read_day_partitions(version, "blocks", days).where(
        to_utc_date("block_time").isin(*days)
    )
    min_block, max_block = blocks.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    in_block_range = col("block_number").between(lit(min_block), lit(max_block))
    facts = {
        name: _read_day_partitions(version, name, days).where(in_block_range)
        for name in ROLLUP_FACTS
    }
    return {"blocks": blocks, "pool_keys": version["pool_keys"], **facts}


@contextmanager
def _recompute_rollups(
    version: Version,
    days: Collection[date] | None,
    materialize: Callable[[DataFrame], DataFrame],
) -> Iterator[dict[str, DataFrame]]:
    """Yield the expected rollups, recomputed from a shared event ledger."""
    chain_tables = version if days is None else _read_chain_for_days(version, days)
    with open_ledger(chain_tables, materialize) as ledger:
        yield {
            name: build_rollup_from_ledger(version, name, chain_tables, ledger)
            for name in ROLLUP_QUERIES
        }


def _compute_drift(
    name: str, stored_df: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    spec = ROLLUP_TABLES[name]
    measures = {
        column: data_type
        for column, data_type in spec.columns.items()
        if column not in spec.key
    }
    measure_struct = struct(
        *(
            col(column).cast(data_type).alias(column)
            for column, data_type in measures.items()
        )
    )
    sides = {"stored": stored_df, "due": recomputed_df}
    combined_df = union_all(
        *(
            df.select(*spec.key, measure_struct.alias(side))
            for side, df in sides.items()
        )
    )
    # The hourly rows of one pool or pair and day are adjacent on disk. Shuffled to the same task, they share their key.
    partition_columns = ("day", *([POOL_KEY] if POOL_KEY in spec.key else PAIR_KEY))
    return (
        pack_columns(combined_df.withColumn("day", to_utc_date("hour")))
        .repartition(
            estimate_task_count(combined_df.sparkSession, combined_df.count()),
            *partition_columns,
        )
        .groupBy("day", *spec.key)
        .agg(
            count("stored").alias("copies"),
            F.max("stored").alias("stored"),
            F.max("due").alias("due"),
        )
        .groupBy(lit(name).alias("rollup_name"), "day")
        .agg(
            expr("count_if(copies = 1 AND stored = due) AS intact_rows"),
            expr("count_if(copies = 0) AS missing_rows"),
            expr("count_if(due IS NULL) AS stale_rows"),
            expr(
                "count_if(stored != due OR copies > 1 AND due IS NOT NULL) AS wrong_rows"
            ),
        )
    )
