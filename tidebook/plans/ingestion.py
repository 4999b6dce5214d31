"""Apply stream messages to a store.

Every batch reduces to two steps: delete all blocks from its lowest rollback point (``cut``) onward,
then append the blocks that are still live at the end of the batch. New messages are first appended
to the store's journal. If a message arrives late, the journal is replayed from that message, so the
result is independent of arrival order and batch size. The batch fails if the journal has already
been pruned past that message.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, unix_seconds

from tidebook.config import IndexerConfig
from tidebook.functions.times import to_utc_date
from tidebook.ingest.decode import decode, decode_fact_rows
from tidebook.ingest.logs import validate_logs
from tidebook.ingest.messages import block_hash
from tidebook.ingest.monitoring import get_rejected_logs
from tidebook.ingest.pools import (
    resolve_pools,
    filter_mev_resist_pools,
    find_new_pool_keys,
    with_key_hash,
)
from tidebook.ingest.reorgs import compute_liveness
from tidebook.ingest.routes import get_routes
from tidebook.operators.joins import union_all
from tidebook.plans import journal
from tidebook.plans.journal import JOURNAL_TABLE, JournalBatch
from tidebook.session import concurrently
from tidebook.sources.schemas import CHAIN_TABLES, POOL_KEY
from tidebook.sources.store import Transaction, Version
from tidebook.sources.tables import Tables

logger = logging.getLogger(__name__)

# Store property: summaries of blocks below this number are valid. Cleared if any of those blocks is deleted.
SETTLED_BELOW_KEY = "settled_below"
# Store property: incremented on every chain change so that derived tables can detect missed updates.
CHAIN_REVISION_KEY = "chain_revision"
MIN_SEQ = -(2**63)
_WAS_HEAD_KEY = "was_head"
# Coalesce tables with fewer logs per task than this; otherwise rare events would produce one small file per task.
_MIN_LOGS_PER_TASK = 50_000


@dataclass(frozen=True)
class ChainChange:
    """The chain changes made by one batch, used to update derived tables.

    Attributes:
        before, after: Store snapshots before and after the batch.
        first_seq, last_seq: Range of journal messages that were applied.
        cut: Lowest block number replaced by the batch.
        high_block: Inclusive upper bound on the block numbers added by the batch.
        changed_since: Earliest timestamp of any delivered or deleted block, in Unix seconds.
        head_time: Timestamp of the last delivered block, in Unix seconds.
        at_head: Whether that block came from the chain head, or ``None`` if nothing was delivered.
        reached_head: Whether a head block followed a non-head block or was the first block ever delivered.
        tables: Tables that may have had rows added or deleted. All others are guaranteed to be unchanged.
        shortened: Subset of ``tables`` that may have had rows deleted.
        arrival: Newly journaled messages, or ``None`` if the batch only replayed the journal.
    """

    before: Version
    after: Version
    first_seq: int
    last_seq: int
    cut: int
    high_block: int
    changed_since: int | None
    head_time: int | None
    at_head: bool | None
    reached_head: bool
    tables: frozenset[str]
    shortened: frozenset[str]
    blocks_deleted: int
    events_added: int
    logs_rejected: int
    arrival: JournalBatch | None

    def __str__(self) -> str:
        counts = f"{self.events_added} events added, {self.logs_rejected} logs rejected"
        lag = (
            timedelta(seconds=int(time.time()) - self.head_time)
            if self.head_time
            else None
        )
        return f"{counts}, {self.blocks_deleted} blocks deleted, at head: {self.at_head}, lag: {lag}"

    def added(self, table: str) -> DataFrame:
        return self.after.read(table, start=self.cut)

    def removed(self, table: str) -> DataFrame:
        return self.before.read(table, start=self.cut)


def load_cursor(tables: Tables) -> int | None:
    """Return the block number up to which the store is known to be complete."""
    row = tables["cursor"].first()
    return row and row.order_key


def save_cursor(
    tx: Transaction,
    order_key: int,
    unique_key: str | None = None,
    seq: int | None = None,
) -> None:
    """Overwrite the cursor. ``last_updated`` is set to the write time and serves as a node heartbeat."""
    values = {
        "order_key": order_key,
        "unique_key": unique_key,
        "last_updated": current_timestamp(),
        "seq": seq,
    }
    single_row = tx.spark.range(1, numPartitions=1)
    tx.replace(
        "cursor",
        single_row.select(*(lit(value).alias(name) for name, value in values.items())),
    )


def delete_blocks(tx: Transaction, start_block: int) -> None:
    """Delete blocks and their events from ``start_block`` onward. Pool keys are retained."""
    for table in CHAIN_TABLES:
        tx.truncate(table, start_block)
    if start_block < tx.properties.get(SETTLED_BELOW_KEY, start_block):
        del tx.properties[SETTLED_BELOW_KEY]
    tx.properties[CHAIN_REVISION_KEY] = tx.properties.get(CHAIN_REVISION_KEY, 0) + 1


def record_partition_block_bounds(
    tx: Transaction, start_block: int | None = None
) -> None:
    """Record min/max block numbers on all date partitions, or only on those written from ``start_block`` onward.

    This lets later reads and deletes by block number skip earlier dates, even if many dates were written together.
    """
    blocks_by_day = tx.read("blocks", start_block).groupBy(
        to_utc_date("block_time").cast("string")
    )
    bounds_by_day = {
        day: bounds
        for day, *bounds in blocks_by_day.agg(
            F.min("block_number"), F.max("block_number")
        ).collect()
    }
    for table in tx.parts.keys() & set(CHAIN_TABLES):
        tx.parts[table] = [
            (
                part.within(*bounds_by_day.get(part.partition, (None, None)))
                if start_block is None or part.lies_from(start_block)
                else part
            )
            for part in tx.parts[table]
        ]


def discard_pending_blocks(tx: Transaction) -> int | None:
    """Delete restored blocks past the cursor, or return the seq of the first streamed block past the cursor.

    The stream does not redeliver blocks, so streamed blocks are replaced by replaying the journal instead.
    """
    if (cursor := load_cursor(tx)) is None:
        return None
    pending_count, first_seq = (
        tx.read("blocks", start=cursor + 1)
        .agg(F.count("*"), F.min("delivered_seq"))
        .first()
    )
    if pending_count and JOURNAL_TABLE not in tx:
        delete_blocks(tx, cursor + 1)
    return first_seq


def get_first_pending_seq(version: Version) -> int | None:
    """Return the delivery seq of the first block past the cursor. A restart replays the journal from this seq."""
    if (cursor := load_cursor(version)) is None or not version.may_hold(
        "blocks", cursor + 1
    ):
        return None
    return (
        version.read("blocks", start=cursor + 1).agg(F.min("delivered_seq")).first()[0]
    )


def merge_pool_keys(
    tx: Transaction,
    messages: DataFrame,
    config: IndexerConfig,
    last_seq: int | None = None,
) -> None:
    """Insert new pools declared in ``messages`` into ``pool_keys`` and, where applicable, ``mev_resist_pool_keys``."""
    if "mev_resist_pool_keys" not in tx:
        tx.replace(
            "mev_resist_pool_keys",
            filter_mev_resist_pools(tx["pool_keys"], config.contracts),
        )
    staged_keys = tx.stage(
        "pool_keys",
        with_key_hash(find_new_pool_keys(messages, tx["pool_keys"], config.contracts)),
    )
    tx.append("pool_keys", staged_keys, high=last_seq)
    tx.append(
        "mev_resist_pool_keys",
        filter_mev_resist_pools(staged_keys.rows, config.contracts),
        high=last_seq,
    )


def apply_messages(
    tx: Transaction, messages: DataFrame, config: IndexerConfig
) -> ChainChange | None:
    """Apply raw messages, which may be out of order or duplicated. Return ``None`` if there are no new messages."""
    if not (new_batch := journal.append_new_messages(tx, messages, config)):
        return None
    change = replay_journal(tx, new_batch.summary.first_seq, config, new_batch)
    if config.journal_depth is not None:
        journal.prune_messages(
            tx,
            config.journal_depth,
            needed_from=get_first_pending_seq(tx),
            whole_parts=True,
        )
    return change


def replay_journal(
    tx: Transaction,
    first_seq: int,
    config: IndexerConfig,
    new_batch: JournalBatch | None = None,
) -> ChainChange:
    """Replay the journal from ``first_seq`` onward, replacing any previous output of those messages."""
    before = tx.frozen()
    messages = journal.read_messages_from(tx, first_seq)
    is_all_new = (
        new_batch and new_batch.is_in_order and new_batch.summary.first_seq == first_seq
    )
    summary = (
        new_batch.summary
        if is_all_new
        else journal.summarize_messages(messages, config.contracts)
    )
    # Orders that depend on a deleted registration become rejected logs, so they must be replayed too.
    registration_seq = _find_deleted_registration_seq(before, summary.cut, config)
    if registration_seq is not None and registration_seq < first_seq:
        return replay_journal(tx, registration_seq, config, new_batch)

    # The rollback removes these messages' blocks. Their pool keys and rejected logs are recomputed below.
    delete_blocks(tx, summary.cut)
    for table in ("pool_keys", "mev_resist_pool_keys", "quarantine"):
        if table in tx:
            tx.truncate(table, first_seq)

    jobs = [
        partial(_get_deleted_block_stats, before, summary.cut),
        lambda: tx.append(
            "blocks", _extract_live_blocks(messages), summary.cut, summary.high_block
        ),
    ]
    if summary.has_declarations or "mev_resist_pool_keys" not in tx:
        jobs.append(partial(merge_pool_keys, tx, messages, config, summary.last_seq))
    if summary.cursor:
        jobs.append(partial(save_cursor, tx, *summary.cursor))
    (blocks_deleted, deleted_since), *_ = concurrently(tx.spark, *jobs)
    row_counts = (
        _write_events(tx, messages, summary, config) if summary.routed_logs else {}
    )
    if sum(part.lies_from(summary.cut) for part in tx.parts["blocks"]) > 1:
        record_partition_block_bounds(tx, summary.cut)

    was_head = tx.properties.get(_WAS_HEAD_KEY, False)
    tx.properties[_WAS_HEAD_KEY] = (
        was_head if summary.at_head is None else summary.at_head
    )
    truncated_tables = frozenset(
        table for table in CHAIN_TABLES if before.may_hold(table, summary.cut)
    )
    change = ChainChange(
        before=before,
        after=tx.frozen(),
        first_seq=first_seq,
        last_seq=summary.last_seq,
        cut=summary.cut,
        high_block=summary.high_block,
        changed_since=min({summary.first_time, deleted_since} - {None}, default=None),
        head_time=summary.head_time,
        at_head=summary.at_head,
        reached_head=bool(
            summary.returns_to_head if was_head else summary.touches_head
        ),
        tables=frozenset(
            {
                "blocks",
                *row_counts,
                *truncated_tables,
                *(["pool_keys"] if summary.has_declarations else []),
            }
        ),
        shortened=truncated_tables,
        blocks_deleted=blocks_deleted,
        events_added=sum(
            count for table, count in row_counts.items() if table != "quarantine"
        ),
        logs_rejected=row_counts.get("quarantine", 0),
        arrival=new_batch,
    )
    logger.info("applied messages %d to %d: %s", first_seq, summary.last_seq, change)
    return change


def _get_deleted_block_stats(version: Version, cut: int) -> tuple[int, int | None]:
    """Return the count and earliest timestamp (Unix seconds) of the blocks deleted from ``cut`` onward."""
    if not version.may_hold("blocks", cut):
        return 0, None
    return (
        version.read("blocks", start=cut)
        .agg(F.count("*"), F.min(unix_seconds("block_time")))
        .first()
    )


def _find_deleted_registration_seq(
    version: Version, cut: int, config: IndexerConfig
) -> int | None:
    """Return the seq of the first streamed TWAMM extension registration deleted from ``cut`` onward, if any."""
    if not version.may_hold("extension_registrations", cut):
        return None
    deleted = version.read("extension_registrations", start=cut).where(
        col("extension") == config.contracts.twamm
    )
    return (
        deleted.join(version.read("blocks", start=cut), "block_number")
        .agg(F.min("delivered_seq"))
        .first()[0]
    )


def _extract_live_blocks(messages: DataFrame) -> DataFrame:
    blocks = compute_liveness(
        messages, "block_number", block_hash(), "block_time"
    ).where("live")
    return blocks.withColumns(
        {"inserted_at": current_timestamp(), "delivered_seq": col("seq")}
    )


def _load_extension_registrations(
    tx: Transaction, messages: DataFrame, live_seqs: DataFrame, config: IndexerConfig
) -> DataFrame | None:
    """Return stored extension registrations plus the batch's live ones, or ``None`` if no indexed route needs them."""
    if all(route.contract != "twamm" for route in get_routes(config.routes)):
        return None
    route_names = ["extension_registrations"]
    logs = (
        validate_logs(messages, config.contracts, route_names)
        .where("reason IS NULL")
        .join(live_seqs, "seq", "left_semi")
    )
    stored = tx["extension_registrations"].withColumn("seq", lit(MIN_SEQ))
    return union_all(
        *(
            df.select("seq", "emitter", "extension")
            for df in (stored, decode(logs, route_names))
        )
    )


def _write_events(
    tx: Transaction, messages: DataFrame, summary: Row, config: IndexerConfig
) -> dict[str, int]:
    """Append the batch's live events and rejected logs to their tables, and return the row count per table.

    Logs are validated and partitioned by destination table in one pass, so each decoder reads only its own partition.
    """
    live_seqs = tx.read("blocks", start=summary.cut).select(
        col("delivered_seq").alias("seq"), lit(True).alias("live")
    )
    registrations = _load_extension_registrations(tx, messages, live_seqs, config)
    route_names = config.routes
    if route_names is not None and registrations is not None:
        route_names = tuple(dict.fromkeys((*route_names, "extension_registrations")))
    logs = validate_logs(messages, config.contracts, route_names)
    validated_logs = (
        resolve_pools(
            logs, tx["pool_keys"], registrations, config.contracts, route_names
        )
        .join(live_seqs, "seq", "left")
        .where("live OR reason IS NOT NULL")
        .withColumn("block_date", to_utc_date("block_time"))
        .selectExpr(
            *(
                "seq",
                "log_position",
                "block_number",
                "transaction_index",
                "event_index",
                "transaction_hash",
            ),
            *("block_date", "emitter", "route", "payload", POOL_KEY, "reason"),
            "IF(reason IS NULL, NULL, data) AS data",
            "IF(reason IS NULL, route, 'quarantine') AS destination",
        )
    )
    destinations = [*(route.name for route in get_routes(route_names)), "quarantine"]
    staged_by_table = stage_logs_by_destination(tx, validated_logs, destinations)

    def write_table(table: str) -> None:
        if table == "quarantine":
            tx.append(
                table,
                get_rejected_logs(staged_by_table[table].logs),
                summary.first_seq,
                summary.last_seq,
            )
        else:
            tx.append(
                table,
                decode_fact_rows(staged_by_table[table].logs, table),
                summary.cut,
                summary.high_block,
            )

    concurrently(tx.spark, *(partial(write_table, table) for table in staged_by_table))
    return {table: staged.size for table, staged in staged_by_table.items()}


class StagedLogs(NamedTuple):
    logs: DataFrame
    size: int


def stage_logs_by_destination(
    tx: Transaction, logs: DataFrame, destinations: Iterable[str]
) -> dict[str, StagedLogs]:
    """Stage logs partitioned by ``destination``, counting rows during the write, and return the non-empty partitions."""
    observation = Observation()
    count_exprs = (
        expr(f"count_if(destination = '{name}') AS `{name}`") for name in destinations
    )
    staged_logs = tx.set_aside(
        "screened_logs",
        logs.observe(observation, *count_exprs),
        partition_by="destination",
    )
    return {
        name: StagedLogs(
            staged_logs.where(f"destination = '{name}'").coalesce(
                math.ceil(row_count / _MIN_LOGS_PER_TASK)
            ),
            row_count,
        )
        for name, row_count in observation.get.items()
        if row_count
    }
