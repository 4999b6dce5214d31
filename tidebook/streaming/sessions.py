"""Incrementally sessionize each locker's trading from a stream of swaps that may arrive out of order.

The state has one row per session and pool, which keeps the distinct pool count exact
when a late-arriving swap merges two sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, when

from tidebook.functions.times import period_number, add_seconds
from tidebook.operators.joins import lookup_join, union_all
from tidebook.sources.schemas import POOL_KEY
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import Tables, with_block_time
from tidebook.streaming.swaps import process_swap_stream

SESSION_GAP_SECONDS = 600


def merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a locker's partial sessions that are at most ``gap_seconds`` apart, keeping one row per session and pool.

    Partial sessions that start in the same time slot of ``gap_seconds`` always belong to the same session,
    so the window only processes one row per slot, however many swaps a locker makes.
    """
    partial_sessions = partial_sessions.withColumn(
        "slot", period_number("session_start", gap_seconds)
    )
    slot_window = Window.partitionBy("locker").orderBy("slot")
    session_expiry = add_seconds(
        F.max("end").over(slot_window.rowsBetween(Window.unboundedPreceding, -1)),
        gap_seconds,
    )
    sessions = (
        partial_sessions.groupBy("locker", "slot")
        .agg(F.min("session_start").alias("start"), F.max("session_end").alias("end"))
        .withColumn(
            "opening",
            when(
                session_expiry.isNull() | (col("start") > session_expiry), col("start")
            ),
        )
        .withColumn("session_start", F.max("opening").over(slot_window))
        .withColumn(
            "session_end",
            F.max("end").over(Window.partitionBy("locker", "session_start")),
        )
    )
    return (
        lookup_join(
            partial_sessions.drop("session_start", "session_end"),
            sessions,
            ["locker", "slot"],
        )
        .groupBy("locker", "session_start", "session_end", POOL_KEY)
        .agg(F.sum("swap_count").alias("swap_count"))
    )


def track_locker_sessions(
    swaps: DataFrame,
    chain: Tables,
    store: Store,
    interval: timedelta | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Incrementally update ``locker_sessions``. A session ends after more than ``gap_seconds`` of inactivity.

    Each batch reads and writes only the sessions that end no earlier than ``gap_seconds`` before its earliest swap.
    """
    state_table = "locker_session_pools"

    def update_sessions(tx: Transaction, batch: Tables) -> None:
        new_sessions = tx.set_aside(
            "session_pieces",
            with_block_time(batch["swaps"], batch)
            .groupBy("locker", POOL_KEY, period_number("block_time", gap_seconds))
            .agg(
                F.min("block_time").alias("session_start"),
                F.max("block_time").alias("session_end"),
                count("*").alias("swap_count"),
            ),
        )
        if (
            cutoff_time := new_sessions.agg(
                unix_seconds(F.min("session_start")) - gap_seconds
            ).first()[0]
        ) is None:
            return
        merged = tx.stage(
            state_table,
            merge_sessions(
                union_all(tx.read(state_table, start=cutoff_time), new_sessions),
                gap_seconds,
            ),
        )
        sessions = merged.rows.groupBy("locker", "session_start", "session_end").agg(
            F.sum("swap_count").alias("swap_count"), count("*").alias("pool_count")
        )
        tx.replace_from(state_table, cutoff_time, merged)
        tx.replace_from("locker_sessions", cutoff_time, sessions)

    process_swap_stream(
        swaps, chain, store, "locker_sessions", update_sessions, interval
    )
