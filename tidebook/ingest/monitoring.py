"""Stream monitoring reports: rejected logs, retractions, reorgs, lag and stalls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from tidebook.ingest.backlog import Backlog
from tidebook.ingest.logs import EVENT_ID_SQL, flatten_logs, routed_log_count_sql
from tidebook.ingest.messages import IS_HEAD, select_headers
from tidebook.ingest.reorgs import compute_liveness, resolve_reorgs
from tidebook.operators.ordered import BY_SEQ, last_non_null, with_running_aggregates
from tidebook.sources.schemas import TABLES


def get_rejected_logs(validated_logs: DataFrame) -> DataFrame:
    """Return the quarantine table rows: each rejected log with its rejection reason and raw data."""
    return validated_logs.where("reason IS NOT NULL").select(
        *TABLES["quarantine"].columns
    )


def build_changelog(backlog: Backlog) -> DataFrame:
    """Build a changelog for downstream consumers: ``sign`` is 1 when an event is delivered and -1 when orphaned."""
    orphans = (
        resolve_reorgs(backlog.messages)
        .where("NOT live")
        .select("seq", "orphaned_by_seq")
    )
    return (
        backlog.screened_logs()
        .where("reason IS NULL")
        .join(orphans, "seq", "left")
        .selectExpr(
            "stack(2, seq, 1, orphaned_by_seq, -1) AS (changed_seq, sign)",
            f"{EVENT_ID_SQL} AS event_id",
            "seq AS delivered_seq",
            "route",
            "transaction_hash",
        )
        .where("changed_seq IS NOT NULL")
        .selectExpr(
            "changed_seq AS seq",
            "event_id",
            "sign",
            "delivered_seq",
            "route",
            "transaction_hash",
        )
    )


def compute_delivery_metrics(backlog: Backlog) -> DataFrame:
    """Compute each delivery's routed log count, deleted block count, lag and refresh flags."""
    data_messages = select_headers(
        backlog.messages.where("msg_type = 'data'"),
        expr(f"{IS_HEAD} AS is_head"),
        expr(f"{routed_log_count_sql(backlog.contracts)} AS events_processed"),
        expr("unix_micros(received_at) - unix_micros(block_time) AS lag_micros"),
    )
    deletions = (
        resolve_reorgs(backlog.messages)
        .where("NOT live")
        .groupBy(col("orphaned_by_seq").alias("seq"))
        .agg(count("*").alias("deleted"))
    )
    return (
        with_running_aggregates(
            data_messages, [], BY_SEQ, was_head=last_non_null("is_head").before()
        )
        .where("is_delivery")
        .withColumn("reached_head", expr("is_head AND was_head IS NOT TRUE"))
        .join(deletions, "seq", "left")
        .selectExpr(
            "seq",
            "cut AS block_number",
            "is_head",
            "events_processed",
            "coalesce(deleted, 0) AS blocks_deleted",
            "deleted IS NOT NULL OR reached_head OR is_head AND events_processed > 0 AS refresh_operational",
            "reached_head AS full_analytical_refresh",
            "(lag_micros - pmod(lag_micros, 1000)) div 1000 AS lag_ms",
        )
    )


def classify_orphaned_transactions(backlog: Backlog) -> DataFrame:
    """Classify each transaction from an orphaned block as dropped, moved, or re-included at the same height."""
    inclusions = (
        flatten_logs(backlog.messages, backlog.contracts)
        .where("route IS NOT NULL AND transaction_hash IS NOT NULL")
        .select("transaction_hash", "seq", "block_number")
        .distinct()
    )
    outcome_sql = """
        CASE
            WHEN final_block_number IS NULL THEN 'dropped'
            WHEN final_block_number = first_block_number THEN 'same_height'
            ELSE 'moved'
        END
    """
    return (
        inclusions.join(compute_liveness(backlog.messages), "seq")
        .groupBy("transaction_hash")
        .agg(
            expr("count_if(NOT live) AS orphaned_deliveries"),
            expr("min_by(block_number, IF(live, NULL, seq)) AS first_block_number"),
            expr("min(IF(live, block_number, NULL)) AS final_block_number"),
        )
        .where("orphaned_deliveries > 0")
        .withColumn("fate", expr(outcome_sql))
    )


def compute_reorg_depths(messages: DataFrame) -> DataFrame:
    """Return the orphaned block count, depth and explicit rollback flag for each message that caused a reorg.

    ``depth`` spans the block number range, including gaps. Use it to tune ``IndexerConfig.usual_reorg_depth``.
    """
    return (
        resolve_reorgs(messages)
        .where("NOT live")
        .groupBy(col("orphaned_by_seq").alias("seq"))
        .agg(
            count("*").alias("blocks_orphaned"), F.max("block_number").alias("old_head")
        )
        .join(select_headers(messages), "seq")
        .selectExpr(
            "seq",
            "NOT is_delivery AS announced",
            "cut",
            "old_head - cut + 1 AS depth",
            "blocks_orphaned",
        )
    )


def find_stalls(
    messages: DataFrame, threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive deliveries, with the heartbeat count for each gap.

    A gap without heartbeats suggests a connection problem; a gap with heartbeats suggests a stalled chain or source.
    """
    is_received = expr("is_delivery AND received_at IS NOT NULL")
    headers = select_headers(messages, "msg_type", "received_at").where(
        is_received | expr("msg_type = 'heartbeat'")
    )
    previous_delivery = last_non_null(
        when(is_received, struct("seq", "received_at"))
    ).before()
    return (
        with_running_aggregates(headers, [], BY_SEQ, previous=previous_delivery)
        .groupBy("previous")
        .agg(
            F.max(when(is_received, struct("seq", "received_at"))).alias("next"),
            count_if(~is_received).alias("beats"),
        )
        .selectExpr(
            "next.seq",
            "previous.received_at AS waited_from",
            "next.received_at AS waited_until",
            "(unix_micros(next.received_at) - unix_micros(previous.received_at)) / 1e6 AS seconds",
            "beats AS heartbeats",
        )
        .where(col("seconds") > threshold.total_seconds())
    )
