"""The command line: ``python -m tidebook <command>``, or this file under ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics.pools import STATE_FACTS
from tidebook.config import DEFAULT_CONTRACTS, Contracts, IndexerConfig
from tidebook.ingest.abi import Event
from tidebook.plans import backups, journal
from tidebook.plans.analytical import refresh_analytical
from tidebook.plans.declared_events import Subscription, index_events
from tidebook.plans.incentive_drop import DEFAULT_BUDGET, publish_drop
from tidebook.plans.ingestion import get_first_pending_seq
from tidebook.plans.operational import refresh_operational
from tidebook.plans.repair import DRIFT_CONDITION, repair_rollups, detect_rollup_drift
from tidebook.queries import catalog
from tidebook.session import build_session
from tidebook.sources.message_log import MessageLog
from tidebook.sources.schemas import FACT_TABLES, POOL_KEY
from tidebook.sources.store import DEFAULT_RETENTION, Store
from tidebook.sources.tables import (
    open_backup,
    open_tables,
    read_stream,
    read_table,
    register_views,
)
from tidebook.sources.warehouse import PoolWarehouse
from tidebook.streaming.declared_events import DeclaredEvents
from tidebook.streaming.indexer import Indexer, standard_views


def _load_contracts(options: argparse.Namespace) -> Contracts:
    return (
        Contracts(**json.loads(options.contracts.read_text()))
        if options.contracts
        else DEFAULT_CONTRACTS
    )


def _build_config(options: argparse.Namespace) -> IndexerConfig:
    names = ("start_block", "refresh_period", "journal_depth", "journals_all_logs")
    return IndexerConfig(
        _load_contracts(options),
        keeps_run_log=True,
        **{name: getattr(options, name) for name in names},
    )


def _load_subscriptions(declarations: Path) -> list[Subscription]:
    def subscription(
        table: str, event: str | dict, emitters: list[str] | None = None
    ) -> Subscription:
        return Subscription(
            table,
            Event.parse(event) if isinstance(event, str) else Event.from_abi(event),
            emitters,
        )

    return [subscription(**entry) for entry in json.loads(declarations.read_text())]


def _build_indexer(store: Store, options: argparse.Namespace) -> Indexer:
    if not options.events:
        return Indexer(store, _build_config(options))
    config = replace(_build_config(options), journals_all_logs=True)
    events = DeclaredEvents(
        _load_subscriptions(options.events), config, options.events_from_seq
    )
    return Indexer(store, config, [*standard_views(config), events])


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow a folder of stream messages, and keep a store's facts, snapshots and rollups current."""
    store = Store(spark, options.store, options.retention)
    if options.backup:
        backups.restore_from_backup(
            store, open_backup(spark, options.backup), cursor=options.backup_cursor
        )
    if options.bytes_per_batch:
        messages = MessageLog(spark, options.messages, options.bytes_per_batch)
    else:
        messages = read_stream(
            spark,
            "stream_messages",
            options.messages,
            options.files_per_batch,
            options.format,
        )
    indexer = _build_indexer(store, options)
    if options.rebuild:
        indexer.recover(rebuild_all=True)
    indexer.run(messages, options.every, options.until_seq, options.idle_timeout)


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a backup into a new store, and apply a backlog of messages in one batch."""
    messages = read_table(spark, "stream_messages", options.messages, options.format)
    backups.sync_store(
        Store(spark, options.store),
        open_backup(spark, options.backup),
        messages,
        _build_config(options),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a store's snapshots and rollups, for stores that no indexer is running on."""
    with Store.existing(spark, options.store).transaction() as tx:
        refresh_operational(tx)
        refresh_analytical(tx, options.since, options.as_of)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the days on which a stopped store's rollups disagree with its events, and rewrite only those."""
    store = Store.existing(spark, options.store)
    if options.dry_run:
        found = detect_rollup_drift(store.current, options.days)
    else:
        with store.transaction() as tx:
            found = repair_rollups(tx, options.days)
    for finding in found.where(DRIFT_CONDITION).orderBy("rollup_name", "day").collect():
        print(json.dumps(finding.asDict(), default=str))


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write fact tables bucketed by pool, or bring such a warehouse up to date."""
    tables = open_tables(spark, options.tables)
    if PoolWarehouse.exists(spark, options.output):
        PoolWarehouse(spark, options.output).update(tables)
    else:
        PoolWarehouse.write(tables, options.output, options.facts, options.buckets)


def _events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index further contract events from their declarations, each into a table of its own."""
    messages = read_table(spark, "stream_messages", options.messages, options.format)
    with Store(spark, options.store).transaction() as tx:
        index_events(
            tx,
            messages,
            _load_subscriptions(options.declarations),
            _load_contracts(options),
        )


def _incentives(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish an incentive drop that rewards the liquidity kept in range in a backup or another store."""
    with Store(spark, options.store).transaction() as tx:
        publish_drop(tx, open_tables(spark, options.tables), options.budget)


def _prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the journalled messages of a stopped store that lie deeper than a number of blocks."""
    with Store.existing(spark, options.store).transaction() as tx:
        journal.prune_messages(tx, options.depth, needed_from=get_first_pending_seq(tx))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a store's blocks, pool keys, facts and cursor as a backup that another node can start from."""
    backups.export_store(
        Store.existing(spark, options.store), options.output, _load_contracts(options)
    )


def _leftovers(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of a stopped store that are no longer needed. Nothing is removed."""
    for folder in Store.existing(spark, options.store, options.retention).leftovers():
        print(folder)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or write out the result of a Spark SQL statement over a store's tables."""
    register_views(Store.existing(spark, options.store).current)
    _emit(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or write out the result of a ready-made query."""
    _emit(catalog()[options.name](spark, options.tables), options)


def _emit(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.format(options.format).save(options.output)
    else:
        rows.show(truncate=False)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _unix_time(text: str) -> int:
    time = datetime.fromisoformat(text)
    return int(time.replace(tzinfo=time.tzinfo or timezone.utc).timestamp())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidebook")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, **settings) -> argparse.ArgumentParser:
        about = action.__doc__
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=about, description=about, **settings
        )
        subparser.set_defaults(action=action)
        return subparser

    listing = "\n".join(
        f"{name}: {query.__doc__}" for name, query in sorted(catalog().items())
    )
    index, sync, refresh, export, leftovers, sql = map(
        command, (_index, _sync, _refresh, _export, _leftovers, _sql)
    )
    events, incentives, prune, repair, warehouse = map(
        command, (_events, _incentives, _prune, _repair, _warehouse)
    )
    query = command(
        _query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )

    for each in (
        index,
        sync,
        refresh,
        export,
        leftovers,
        sql,
        events,
        incentives,
        prune,
        repair,
    ):
        each.add_argument("--store", required=True, help="the store's folder")
    for each in (index, sync, sql, query, events):
        each.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "orc")
        )
    for each in (index, sync, export, events):
        each.add_argument(
            "--contracts",
            type=Path,
            help="a JSON file with the eight contract addresses",
        )
    for each in (index, leftovers):
        about = "how long a superseded version stays readable"
        each.add_argument(
            "--retention",
            type=_seconds,
            default=DEFAULT_RETENTION,
            metavar="SECONDS",
            help=about,
        )
    for each in (index, sync, events):
        each.add_argument(
            "--messages", required=True, help="the folder of stream messages"
        )
    for each in (index, sync):
        each.add_argument(
            "--backup",
            required=each is sync,
            help="the backup that a new store starts from",
        )
        each.add_argument("--start-block", type=int, default=IndexerConfig.start_block)
        each.add_argument(
            "--refresh-period",
            type=_seconds,
            default=IndexerConfig.refresh_period,
            metavar="SECONDS",
        )
        each.add_argument(
            "--journal-depth",
            type=int,
            metavar="BLOCKS",
            help="prune messages that lie further back",
        )
        each.add_argument(
            "--journal-all-logs",
            dest="journals_all_logs",
            action="store_true",
            help="foreign ones too",
        )
    index.add_argument(
        "--backup-cursor",
        type=int,
        metavar="BLOCK",
        help="the backup's last complete block",
    )
    index.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, and look for input this often",
    )
    index.add_argument(
        "--idle-timeout",
        type=_seconds,
        metavar="SECONDS",
        help="fail if no block comes for this long",
    )
    index.add_argument(
        "--until-seq", type=int, metavar="SEQ", help="stop after this message"
    )
    index.add_argument(
        "--rebuild",
        action="store_true",
        help="first derive all tables anew from the facts",
    )
    index.add_argument(
        "--events",
        type=Path,
        metavar="FILE",
        help="keep further events current; see `events`",
    )
    index.add_argument(
        "--events-from-seq",
        type=int,
        metavar="SEQ",
        help="take those only from this message on",
    )
    pace = index.add_mutually_exclusive_group()
    pace.add_argument("--files-per-batch", type=int, metavar="COUNT")
    pace.add_argument(
        "--bytes-per-batch",
        type=int,
        metavar="COUNT",
        help="read Parquet by ranges of seq, not by file",
    )
    events.add_argument(
        "declarations",
        type=Path,
        help="a JSON list of objects with table, event and maybe emitters",
    )
    incentives.add_argument(
        "--budget", type=int, default=DEFAULT_BUDGET, help="what each pool shares out"
    )
    prune.add_argument("--depth", type=int, required=True, metavar="BLOCKS")
    refresh.add_argument(
        "--since",
        type=_unix_time,
        metavar="TIME",
        help="the first hour to recompute (ISO 8601)",
    )
    refresh.add_argument(
        "--as-of",
        type=_unix_time,
        metavar="TIME",
        help="where the 24-hour statistics end",
    )
    repair.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="check only these UTC days",
    )
    repair.add_argument(
        "--dry-run",
        action="store_true",
        help="only list them, which a running store allows too",
    )
    pool_facts = [
        name for name, spec in FACT_TABLES.items() if POOL_KEY in spec.columns
    ]
    warehouse.add_argument("--output", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--facts",
        nargs="+",
        default=STATE_FACTS,
        choices=pool_facts,
        help="of a new warehouse",
    )
    warehouse.add_argument(
        "--buckets", type=int, metavar="COUNT", help="of a new warehouse"
    )
    sql.add_argument("statement")
    query.add_argument("name", choices=catalog(), metavar="name")
    for each in (query, incentives, warehouse):
        each.add_argument(
            "--tables",
            required=True,
            help="a backup folder or, unless messages are needed, a store",
        )
    for each in (export, sql, query):
        each.add_argument(
            "--output",
            required=each is export,
            help="a folder to write to, which must be new",
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    options.action(spark or build_session(), options)


if __name__ == "__main__":
    main()
