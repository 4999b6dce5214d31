"""A deduplicated journal of state-changing stream messages, used to replay late-arriving messages in order.

Only the tail of the journal is ever replayed. Pruning drops messages too old to be affected by a reorg or a late
arrival. Their sequence numbers are retained so that redelivered duplicates are still detected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tidebook.config import Contracts, IndexerConfig
from tidebook.ingest.logs import routed_log_count_sql, mask_unrouted_logs
from tidebook.ingest.messages import ROLLBACK_FROM_SQL, IS_DELIVERY, IS_HEAD
from tidebook.ingest.reorgs import compute_liveness
from tidebook.ingest.routes import ROUTES
from tidebook.operators.joins import union_all
from tidebook.operators.shuffles import pack, unpack
from tidebook.sources.store import StagedWrite, Transaction, Version

JOURNAL_TABLE = "stream_messages"
# Store property: seq of the last message already included in the restored backup.
RESTORED_SEQ_KEY = "restored_seq"

_LAST_SEQ_KEY = "journal/last_seq"
_HIGHEST_BLOCK_KEY = "journal/highest_block"
# Seq of the last message journaled without its unrouted logs.
_LAST_TRIMMED_SEQ_KEY = "journal/last_trimmed_seq"
# Pruning state: the block `horizon`, the `last_seq` pruned, and cumulative counts of pruned `messages` and `logs`.
_PRUNE_STATE_KEY = "journal/pruned"
_INITIAL_PRUNE_STATE = {"horizon": None, "last_seq": None, "messages": 0, "logs": 0}
_LOG_COUNT_SQL = f"bigint(IF({IS_DELIVERY}, coalesce(array_size(logs), 0), 0))"


class JournalPrunedError(RuntimeError):
    """Raised when a batch requires messages that are no longer in the journal."""


@dataclass(frozen=True)
class JournalBatch:
    """Newly journaled messages, their summary (see :func:`summarize_messages`), and whether all arrived in order."""

    messages: StagedWrite
    summary: Row
    is_in_order: bool


def filter_after_backup(messages: DataFrame, version: Version) -> DataFrame:
    """Filter out messages already included in the backup that the store was restored from."""
    restored_seq = version.properties.get(RESTORED_SEQ_KEY)
    return (
        messages if restored_seq is None else messages.where(col("seq") > restored_seq)
    )


def append_new_messages(
    tx: Transaction, messages: DataFrame, config: IndexerConfig
) -> JournalBatch | None:
    """Append unseen, state-changing messages to the journal. Return ``None`` if there are none.

    Duplicates are detected by seq alone, so known messages are never written. The summary of the new messages is
    computed during the write to avoid an extra scan.
    """
    new_messages = filter_after_backup(messages, tx).where(
        f"{ROLLBACK_FROM_SQL} IS NOT NULL"
    )
    if (last_seen_seq := tx.properties.get(_LAST_SEQ_KEY)) is not None:
        if (first_seq := new_messages.agg(F.min("seq")).first()[0]) is None:
            return None
        if first_seq <= last_seen_seq:
            seen_seqs = union_all(
                *(
                    tx.read(table, start=first_seq).select("seq")
                    for table in (JOURNAL_TABLE, "pruned_messages")
                )
            )
            new_messages = new_messages.join(seen_seqs, "seq", "left_anti")
    new_messages = _clamp_to_start_block(new_messages, config.start_block)
    if not config.journals_all_logs:
        new_messages = mask_unrouted_logs(new_messages, config.contracts)

    observation = Observation()
    staged = tx.stage(
        JOURNAL_TABLE,
        _deduplicate_messages(new_messages).observe(
            observation, *_summary_aggregates(config.contracts)
        ),
    )
    summary = Row(**observation.get)
    if not summary.messages:
        return None
    tx.append(JOURNAL_TABLE, staged, summary.first_seq, summary.last_seq)
    last_trimmed_seq = None if config.journals_all_logs else summary.last_seq
    high_watermarks = {
        _LAST_SEQ_KEY: summary.last_seq,
        _HIGHEST_BLOCK_KEY: summary.highest_delivered,
        _LAST_TRIMMED_SEQ_KEY: last_trimmed_seq,
    }
    for name, value in high_watermarks.items():
        tx.properties[name] = max(
            {tx.properties.get(name), value} - {None}, default=None
        )
    return JournalBatch(
        staged,
        summary,
        is_in_order=last_seen_seq is None or summary.first_seq > last_seen_seq,
    )


def read_messages_from(version: Version, first_seq: int) -> DataFrame:
    """Read all messages from ``first_seq`` onward. Raise :class:`JournalPrunedError` if any have been pruned."""
    last_pruned_seq = version.properties.get(_PRUNE_STATE_KEY, _INITIAL_PRUNE_STATE)[
        "last_seq"
    ]
    if last_pruned_seq is not None and first_seq <= last_pruned_seq:
        raise JournalPrunedError(
            f"messages from {first_seq} on must be replayed, but those up to {last_pruned_seq} are pruned"
        )
    return version.read(JOURNAL_TABLE, start=first_seq)


def read_full_messages_from(version: Version, first_seq: int) -> DataFrame:
    """Read messages like :func:`read_messages_from`, but also require that their unrouted logs were retained."""
    if (
        last_trimmed_seq := version.properties.get(_LAST_TRIMMED_SEQ_KEY)
    ) is not None and first_seq <= last_trimmed_seq:
        raise JournalPrunedError(
            f"all logs are needed, but messages up to {last_trimmed_seq} have only those with a route"
        )
    return read_messages_from(version, first_seq)


def summarize_messages(messages: DataFrame, contracts: Contracts) -> Row:
    """Compute the batch-level statistics needed to apply journaled messages."""
    return messages.agg(*_summary_aggregates(contracts)).first()


def prune_messages(
    tx: Transaction,
    depth: int,
    needed_from: int | None = None,
    whole_parts: bool = False,
) -> None:
    """Prune all messages before the first one whose rollback point is above the retention horizon.

    The horizon is ``depth`` blocks below the highest block ever delivered. Pruning is atomic and idempotent.

    Args:
        needed_from: Always retain messages from this seq onward.
        whole_parts: Whether to avoid rewriting files. Old messages that share a file with newer ones are then retained.
    """
    if (highest_block := tx.properties.get(_HIGHEST_BLOCK_KEY)) is None:
        return
    horizon, prune_state = highest_block - depth, tx.properties.get(
        _PRUNE_STATE_KEY, _INITIAL_PRUNE_STATE
    )
    first_recent_seq = (
        tx[JOURNAL_TABLE]
        .where(f"{ROLLBACK_FROM_SQL} > {horizon}")
        .agg(F.min("seq"))
        .first()[0]
    )
    first_retained_seq = min(
        {first_recent_seq, needed_from, tx.properties[_LAST_SEQ_KEY] + 1} - {None}
    )
    tx.properties[_PRUNE_STATE_KEY] = prune_state = prune_state | {"horizon": horizon}

    expired_parts = [
        part for part in tx.parts[JOURNAL_TABLE] if part.lies_before(first_retained_seq)
    ]
    boundary_parts = [
        part
        for part in tx.parts[JOURNAL_TABLE]
        if not (
            whole_parts or part in expired_parts or part.lies_from(first_retained_seq)
        )
    ]
    if not expired_parts and not boundary_parts:
        return
    observation = Observation()
    aggregates = map(
        expr,
        (
            "count(*) AS messages",
            f"coalesce(sum({_LOG_COUNT_SQL}), 0) AS logs",
            "max(seq) AS last_seq",
        ),
    )
    pruned_messages = tx.scan(JOURNAL_TABLE, expired_parts + boundary_parts).where(
        col("seq") < first_retained_seq
    )
    tx.append(
        "pruned_messages",
        pruned_messages.observe(observation, *aggregates),
        high=first_retained_seq - 1,
    )
    if boundary_parts:
        retained_messages = tx.scan(JOURNAL_TABLE, boundary_parts).where(
            col("seq") >= first_retained_seq
        )
        tx.append(
            JOURNAL_TABLE,
            retained_messages,
            first_retained_seq,
            max(part.high for part in boundary_parts),
        )
    tx.drop_parts(JOURNAL_TABLE, expired_parts + boundary_parts)
    counts = {
        name: prune_state[name] + observation.get[name] for name in ("messages", "logs")
    }
    last_pruned_seq = max(
        {prune_state["last_seq"], observation.get["last_seq"]} - {None}, default=None
    )
    tx.properties[_PRUNE_STATE_KEY] = (
        prune_state | counts | {"last_seq": last_pruned_seq}
    )


def build_journal_overview(version: Version) -> DataFrame:
    """Return each journal message's rollback point, log count and liveness, along with overall pruning statistics."""
    messages = version[JOURNAL_TABLE]
    prune_state = version.properties.get(_PRUNE_STATE_KEY, _INITIAL_PRUNE_STATE)
    prune_stats = {
        "horizon": prune_state["horizon"],
        "dropped_messages": prune_state["messages"],
        "dropped_logs": prune_state["logs"],
    }
    message_stats = messages.selectExpr(
        "seq",
        "msg_type",
        f"{ROLLBACK_FROM_SQL} AS cut",
        f"{_LOG_COUNT_SQL} AS log_count",
    )
    with_liveness = message_stats.join(compute_liveness(messages), "seq", "left")
    return with_liveness.withColumns(
        {name: lit(value).cast("bigint") for name, value in prune_stats.items()}
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by seq. Logs are mostly hex strings, so they are packed as bytes to reduce shuffle size."""

    def transform_logs(convert: Callable[[str], str]) -> Column:
        return expr(f"""transform(logs, log -> IF(log IS NULL, NULL, struct(
            {convert("log.address")} AS address,
            transform(log.topics, topic -> {convert("topic")}) AS topics,
            {convert("log.data")} AS data,
            log.transaction_index AS transaction_index,
            log.log_index AS log_index,
            {convert("log.transaction_hash")} AS transaction_hash)))""")

    return (
        messages.withColumn("logs", transform_logs(pack))
        .dropDuplicates(["seq"])
        .withColumn("logs", transform_logs(unpack))
    )


def _clamp_to_start_block(messages: DataFrame, start_block: int) -> DataFrame:
    """Convert messages with a rollback point below ``start_block`` into rollbacks to ``start_block - 1``.

    These messages orphan every indexed block, but must not delete earlier blocks, which would never be re-ingested.
    """
    rollback = {
        "msg_type": "'invalidate'",
        "cursor_order_key": start_block - 1,
        "cursor_unique_key": "NULL",
    }
    overrides = {**rollback, "logs": "NULL"}.items()
    return messages.withColumns(
        {
            name: expr(f"IF({ROLLBACK_FROM_SQL} < {start_block}, {value}, {name})")
            for name, value in overrides
        }
    )


def _summary_aggregates(contracts: Contracts) -> list[Column]:
    delivery_seq = f"IF({IS_DELIVERY}, seq, NULL)"
    cursor = "struct(cursor_order_key, lower(cursor_unique_key), seq)"
    is_pool_initialization = (
        f"topics -> lower(get(topics, 0)) = '{ROUTES['pool_initializations'].topic}'"
    )
    aggregates = (
        "count(*) AS messages",
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
        f"min({ROLLBACK_FROM_SQL}) AS cut",
        f"max({ROLLBACK_FROM_SQL}) AS high_block",
        f"max(IF({IS_DELIVERY}, block_number, NULL)) AS highest_delivered",
        f"unix_seconds(min(IF({IS_DELIVERY}, block_time, NULL))) AS first_time",
        f"unix_seconds(max_by(block_time, {delivery_seq})) AS head_time",
        f"max_by({IS_HEAD}, {delivery_seq}) AS at_head",
        f"any({IS_DELIVERY} AND {IS_HEAD}) AS touches_head",
        f"max(IF({IS_HEAD}, {delivery_seq}, NULL)) > min(IF({IS_HEAD}, NULL, {delivery_seq})) AS returns_to_head",
        f"max_by({cursor}, nvl2(cursor_order_key, seq, NULL)) AS cursor",
        f"sum({routed_log_count_sql(contracts)}) AS routed_logs",
        f"any(exists(logs.topics, {is_pool_initialization})) AS has_declarations",
    )
    return list(map(expr, aggregates))
