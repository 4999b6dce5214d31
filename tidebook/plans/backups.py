"""Export backups, restore a store from a backup, and sync the restored store in a single batch run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidebook.config import DEFAULT_CONTRACTS, Contracts, IndexerConfig
from tidebook.ingest.pools import filter_mev_resist_pools
from tidebook.operators.joins import union_all
from tidebook.plans.ingestion import (
    apply_messages,
    record_partition_block_bounds,
    discard_pending_blocks,
    load_cursor,
    save_cursor,
)
from tidebook.plans.journal import RESTORED_SEQ_KEY
from tidebook.plans.validation import validate_event_integrity
from tidebook.session import concurrently
from tidebook.sources.files import Folder
from tidebook.sources.schemas import BACKUP_FACTS, CHAIN_TABLES, FACT_TABLES, POOL_KEY
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import (
    EXPORT_FINISHED,
    EXPORT_STARTED,
    Backup,
    BlockRange,
    CachingTables,
    Tables,
    union_event_keys,
    with_block_date,
    with_day,
)

REQUIRED_TABLES = ("blocks", "pool_keys", *BACKUP_FACTS)
EXPORTED_TABLES = (*CHAIN_TABLES, "pool_keys", "mev_resist_pool_keys", "cursor")


def restore_from_backup(
    store: Store,
    backup: Backup,
    table_names: Sequence[str] | None = None,
    cursor: int | None = None,
    copy: bool = False,
) -> Store:
    """Initialize a new store from a backup. Does nothing if the store already has a commit.

    An exported cursor records the seq of the message that set it. The restored store only accepts later messages
    from that stream.

    Args:
        table_names: Tables to restore. Defaults to the required tables plus any others written by
            :func:`export_store`.
        cursor: Last complete block at the time of the backup. Overrides the backup's own cursor.
        copy: Whether to copy the rows into the store, partitioned by block date. Otherwise the backup's files are
            read in place, which is instant at any size but requires them to remain available. They are never modified.
    """
    if store.version:
        return store
    if table_names is None:
        table_names = [
            name
            for name in EXPORTED_TABLES
            if name in REQUIRED_TABLES or name in backup
        ]
    with store.transaction() as tx:
        attached_tables = (
            [] if copy else [name for name in table_names if backup.has_files_of(name)]
        )
        for name in attached_tables:
            tx.attach(name, backup.path(name))
        source = CachingTables(backup)
        concurrently(
            store.spark,
            *(
                partial(_copy_table, tx, source, name)
                for name in table_names
                if name not in attached_tables
            ),
        )
        if copy and "blocks" in tx:
            record_partition_block_bounds(tx)
        if cursor is not None:
            save_cursor(tx, cursor)
        elif (
            "cursor" in tx
            and (restored_seq := tx["cursor"].agg(F.max("seq")).first()[0]) is not None
        ):
            tx.properties[RESTORED_SEQ_KEY] = restored_seq
    return store


def _copy_table(tx: Transaction, backup: Tables, name: str) -> None:
    df = backup[name]
    tx.replace(
        name,
        (
            with_block_date(df, backup).hint("rebalance", "block_date")
            if name in FACT_TABLES
            else df
        ),
    )


def export_store(
    store: Store, output_path: str, contracts: Contracts = DEFAULT_CONTRACTS
) -> Backup:
    """Export the current store version, up to its cursor, to a new folder as a self-contained backup.

    The folder cannot be opened as a backup until all tables have been written.
    """
    version = store.current
    output_folder = Folder(store.spark, output_path)
    cursor = load_cursor(version)
    complete_range = BlockRange(version, end=None if cursor is None else cursor + 1)
    tables = {name: complete_range[name] for name in EXPORTED_TABLES}
    tables["mev_resist_pool_keys"] = filter_mev_resist_pools(
        version["pool_keys"], contracts
    ).select(POOL_KEY)

    def write_table(name: str) -> None:
        # These sequence numbers are only meaningful with this store's journal.
        tables[name].drop("delivered_seq", "declared_seq").write.parquet(
            f"{output_folder.root}/{name}.parquet"
        )

    if output_folder.names_in(""):
        raise FileExistsError(f"{output_folder.root} is not empty")
    output_folder.publish_text(EXPORT_STARTED, "")
    concurrently(store.spark, *(partial(write_table, name) for name in tables))
    output_folder.publish_text(EXPORT_FINISHED, "")
    return Backup(store.spark, output_path)


def sync_store(
    store: Store, backup: Backup, messages: DataFrame, config: IndexerConfig
) -> None:
    """Copy a backup into the store, discard its pending blocks, and apply a message backlog. Idempotent."""
    restore_from_backup(store, backup, copy=True)
    with store.transaction() as tx:
        discard_pending_blocks(tx)
        apply_messages(tx, messages, config)
        validate_event_integrity(tx)


def build_inventory(tables: Tables) -> DataFrame:
    """Return the daily row count and ID range for the blocks table and each fact table."""
    ids = union_all(
        union_event_keys(tables, FACT_TABLES).selectExpr(
            "table_name", "block_number", "event_id AS id"
        ),
        tables["blocks"].selectExpr(
            "'blocks' AS table_name", "block_number", "block_number AS id"
        ),
    )
    return (
        with_day(ids, tables)
        .groupBy("table_name", "day")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
