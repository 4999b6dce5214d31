"""Tests for running a node: recovery, refresh policy, job idempotency, backups and the CLI."""

import json
import re
import threading
from dataclasses import asdict, replace
from datetime import timedelta

import pytest

from tests.support import expected_reports, expected_streams
from tests.support.chain import (
    address,
    make_pool_init_log,
    make_data_message,
    encode_log,
    pool_key,
    replay,
    make_invalidate_message,
)
from tests.support.nodes import (
    POOL,
    SWAPS_ONLY_CONFIG,
    collect_block_numbers,
    make_swap_log,
)
from tests.support.rows import (
    Row,
    assert_rows_equal,
    create_input_dfs,
    collect_rows,
    write_tables,
)
from tidebook.analytics.depth import pair_median_tick
from tidebook.cli import main
from tidebook.config import DEFAULT_CONTRACTS as CONTRACTS, IndexerConfig
from tidebook.functions.times import DAY
from tidebook.plans.analytical import refresh_analytical, refresh_rollup
from tidebook.plans.backups import export_store, restore_from_backup, sync_store
from tidebook.plans.ingestion import (
    SETTLED_BELOW_KEY,
    delete_blocks,
    load_cursor,
    merge_pool_keys,
)
from tidebook.plans.journal import JOURNAL_TABLE
from tidebook.plans.operational import refresh_operational, compact_settled_events
from tidebook.plans.validation import IntegrityError
from tidebook.queries import reports
from tidebook.sources.schemas import (
    FACT_TABLES,
    OPERATIONAL_SNAPSHOTS,
    ROLLUP_TABLES,
    TABLES,
)
from tidebook.sources.store import Store
from tidebook.sources.tables import Backup, get_head_timestamp
from tidebook.streaming.indexer import Indexer
from tidebook.streaming.views import (
    AnalyticalTables,
    HourlyVolume,
    OperationalSnapshots,
    TickLiquidity,
)


def test_recover_drops_pending_backup_blocks_and_is_idempotent(store, backup):
    cursor = collect_block_numbers(backup)[40]
    indexer = Indexer(
        restore_from_backup(store, backup, cursor=cursor), views=[TickLiquidity()]
    )
    indexer.recover()
    assert collect_block_numbers(store) == collect_block_numbers(backup)[:41]
    version = store.version
    indexer.recover()
    assert store.version == version


def test_recover_rebuilds_stale_view(store, messages):
    deposit = encode_log(
        "position_updates", 1, pool_id=POOL.pool_id, upper_bound=10, liquidity_delta=4
    )
    Indexer(store, views=[TickLiquidity()]).apply(
        messages(make_data_message(1, 10, make_pool_init_log(POOL), deposit))
    )
    Indexer(store, views=[]).apply(messages(make_data_message(2, 11, deposit)))
    Indexer(store, views=[TickLiquidity()]).recover()
    assert [
        row.total_liquidity_on_tick for row in store["tick_liquidity"].collect()
    ] == [8, 8]


def test_recover_repairs_corrupted_tick_liquidity(store, backup, world):
    Indexer(restore_from_backup(store, backup), views=[TickLiquidity()]).recover()
    with store.transaction() as tx:
        tx.replace("tick_liquidity", tx["tick_liquidity"].where("tick > 0"))
    Indexer(store, views=[TickLiquidity()]).recover()
    assert_rows_equal(store["tick_liquidity"], expected_streams.tick_table(world))


def test_recover_keeps_streamed_block_beyond_cursor(spark, store, messages):
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, views=[])
    indexer.apply(
        messages(
            make_data_message(1, 10, make_pool_init_log(POOL)),
            make_data_message(2, 11, make_swap_log(8), cursor_order_key=None),
        )
    )
    reopened = Store(spark, store.root)
    Indexer(reopened, SWAPS_ONLY_CONFIG, views=[]).recover()
    assert (
        load_cursor(reopened),
        collect_block_numbers(reopened),
        reopened["swaps"].count(),
    ) == (10, [10, 11], 1)


def test_late_pool_initialization_releases_quarantined_logs(store, messages):
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, views=[])
    indexer.apply(messages(make_data_message(2, 11, make_swap_log(8))))
    assert (store["quarantine"].count(), store["swaps"].count()) == (1, 0)
    indexer.apply(messages(make_data_message(1, 10, make_pool_init_log(POOL))))
    assert (store["quarantine"].count(), store["swaps"].count()) == (0, 1)


def test_orphaned_registration_quarantines_dependent_orders(store, messages):
    pool = pool_key(address(1), address(2), 0, 0, CONTRACTS.twamm)
    registration = encode_log("extension_registrations", 1, extension=CONTRACTS.twamm)
    order = encode_log(
        "twamm_order_updates", sell_token=pool.token0, buy_token=pool.token1, value=3
    )
    indexer = Indexer(store, IndexerConfig(routes=("twamm_order_updates",)), views=[])
    indexer.apply(
        messages(
            make_data_message(1, 10, make_pool_init_log(pool), registration),
            make_data_message(2, 11, order),
        )
    )
    assert (store["quarantine"].count(), store["twamm_order_updates"].count()) == (0, 1)
    indexer.apply(messages(make_invalidate_message(3, cursor=9)))
    assert (store["quarantine"].count(), store["twamm_order_updates"].count()) == (1, 0)
    assert store["pool_keys"].count() == 1


def test_skips_blocks_below_start_block(store, messages):
    Indexer(store, IndexerConfig(start_block=11), views=[]).apply(
        messages(make_data_message(1, 10), make_data_message(2, 11))
    )
    assert collect_block_numbers(store) == [11]


@pytest.mark.parametrize("batch_size", [3, 1])
def test_reorg_below_start_block_orphans_indexed_blocks_but_keeps_backup_blocks(
    spark, store, messages, batch_size
):
    with store.transaction() as tx:
        tx.replace(
            "blocks",
            create_input_dfs(
                spark, blocks=[make_data_message(0, 9), make_data_message(0, 10)]
            )["blocks"],
        )
    input_messages = [
        make_data_message(1, 11),
        make_data_message(2, 10),
        make_data_message(3, 12),
    ]
    for offset in range(0, 3, batch_size):
        Indexer(store, IndexerConfig(start_block=11), views=[]).apply(
            messages(*input_messages[offset : offset + batch_size])
        )
    assert collect_block_numbers(store) == [9, 10, 12]


def test_journal_records_only_new_messages_and_routed_logs(store, messages, writes):
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, views=[])
    unrouted_log = Row(make_swap_log(1), address=address(0xF0))
    seen_messages = [
        make_data_message(1, 10, make_pool_init_log(POOL)),
        make_data_message(3, 12),
    ]
    indexer.apply(messages(*seen_messages))
    writes.clear()
    indexer.apply(
        messages(
            *seen_messages,
            make_data_message(2, 11, unrouted_log, make_swap_log(8)),
            make_data_message(4, 13),
        )
    )
    (journal_rows,) = (
        collect_rows(df) for label, df in writes if label == JOURNAL_TABLE
    )
    assert {message.seq: message.logs for message in journal_rows} == {
        2: [None, make_swap_log(8)],
        4: [],
    }
    assert (collect_block_numbers(store), store["swaps"].count()) == (
        [10, 11, 12, 13],
        1,
    )


def test_batch_writes_only_changed_data(store, messages, writes):
    oracle_pool = pool_key(address(3), address(4), 0, 10, CONTRACTS.oracle)
    indexer = Indexer(
        store,
        views=[TickLiquidity(), HourlyVolume(), OperationalSnapshots(IndexerConfig())],
    )
    indexer.apply(
        messages(
            make_data_message(
                1,
                10,
                make_pool_init_log(POOL),
                make_swap_log(5),
                make_pool_init_log(oracle_pool, 2),
            )
        )
    )
    previous_update_time = store["cursor"].first().last_updated

    writes.clear()
    indexer.apply(messages(make_data_message(2, 11)))
    assert {label for label, _ in writes} == {JOURNAL_TABLE, "blocks", "cursor"}
    assert store["cursor"].first().last_updated > previous_update_time

    indexer.apply(messages(make_data_message(3, 60, make_swap_log(7))))
    assert "oracle_pool_states" not in dict(writes) and "tick_liquidity" not in dict(
        writes
    )
    for name in ("pool_states", "live_hourly_volume"):
        latest_part_df = store.spark.read.parquet(
            f"{store.root}/{store.current.parts[name][-1].path}"
        )
        assert (latest_part_df.count(), store[name].count()) == (1, 2)
    plan = (
        dict(writes)["live_hourly_volume"]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scans = re.findall(r"FileScan parquet \[[^]]*,volume#.*", plan)
    assert scans and all("GreaterThanOrEqual(hour," in scan for scan in scans)


def test_view_failure_rolls_back_batch(store, messages, monkeypatch):
    indexer = Indexer(store, views=[TickLiquidity()])
    indexer.apply(messages(make_data_message(1, 10)))
    monkeypatch.setattr(TickLiquidity, "update", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        indexer.apply(messages(make_data_message(2, 9, make_pool_init_log(POOL))))
    assert (
        load_cursor(store),
        collect_block_numbers(store),
        store["pool_keys"].count(),
    ) == (10, [10], 0)


def test_analytical_refresh_failure_does_not_stop_indexing(
    store, messages, monkeypatch, caplog
):
    monkeypatch.setattr(
        "tidebook.streaming.views.refresh_analytical", lambda *_, **__: 1 / 0
    )
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, [AnalyticalTables(SWAPS_ONLY_CONFIG)])
    indexer.apply(messages(make_data_message(1, 10)))
    indexer.wait_for_refresh()
    assert collect_block_numbers(store) == [10] and "a refresh failed" in caplog.text
    with pytest.raises(ZeroDivisionError):
        indexer.flush()


def test_refreshes_wait_for_chain_head_and_refresh_period(store, messages, monkeypatch):
    refreshes = set()
    monkeypatch.setattr(
        "tidebook.streaming.views.refresh_operational",
        lambda *_: refreshes.add("operational"),
    )
    monkeypatch.setattr(
        "tidebook.streaming.views.refresh_analytical",
        lambda tx, since, **_: refreshes.add(since or "all"),
    )
    config = replace(SWAPS_ONLY_CONFIG, refresh_period=timedelta(hours=1))
    indexer = Indexer(
        store, config, [OperationalSnapshots(config), AnalyticalTables(config)]
    )
    indexer.recover()

    def apply_and_get_refreshes(message: Row) -> set:
        refreshes.clear()
        indexer.apply(messages(message))
        indexer.wait_for_refresh()
        return refreshes

    assert (
        apply_and_get_refreshes(make_data_message(1, 100, production="backfill"))
        == set()
    )
    assert apply_and_get_refreshes(
        make_data_message(2, 100, production="backfill")
    ) == {"operational"}
    assert apply_and_get_refreshes(
        make_data_message(3, 200, make_pool_init_log(POOL))
    ) == {"operational", "all"}
    assert apply_and_get_refreshes(make_data_message(4, 210, make_swap_log(1))) == {
        "operational",
        600 * 210 - 7200,
    }
    assert apply_and_get_refreshes(make_data_message(5, 211)) == set()
    assert apply_and_get_refreshes(make_invalidate_message(6, cursor=99)) == {
        "operational"
    }
    assert apply_and_get_refreshes(make_data_message(7, 216, make_swap_log(1))) == {
        "operational",
        600 * 96,
    }
    assert (
        apply_and_get_refreshes(
            make_data_message(8, 217, make_swap_log(1), production="backfill")
        )
        == set()
    )
    assert apply_and_get_refreshes(make_data_message(9, 218)) == {"operational", "all"}


def test_indexing_continues_while_refresh_reads_isolated_snapshot(
    store, messages, monkeypatch
):
    refresh_unblocked = threading.Event()
    name = "hourly_volume_by_token"
    monkeypatch.setattr(
        "tidebook.streaming.views.refresh_analytical",
        lambda tx, since, **_: refresh_unblocked.wait(300)
        and refresh_rollup(tx, name, since),
    )
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, [AnalyticalTables(SWAPS_ONLY_CONFIG)])
    indexer.apply(
        messages(make_data_message(1, 10, make_pool_init_log(POOL), make_swap_log(5)))
    )
    indexer.apply(messages(make_data_message(2, 10, make_swap_log(7))))
    assert store["swaps"].first().delta0 == 7 and name not in store
    refresh_unblocked.set()
    indexer.wait_for_refresh()
    assert (store["swaps"].first().delta0, store[name].first().volume) == (7, 5)
    indexer.flush()
    assert [row.volume for row in store[name].collect()] == [7]


def test_periodic_refresh_bounds_all_swap_scans_when_latest_pair_swap_is_orphaned(
    store, messages, writes
):
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, views=[])
    history = [
        make_data_message(block, block, make_pool_init_log(POOL), make_swap_log(block))
        for block in (6, 59, 61, 600)
    ]
    unpriced_swap = encode_log("swaps", pool_id=POOL.pool_id, delta0=1)
    for batch, since in (
        (history, None),
        ([make_data_message(601, 600, unpriced_swap)], 600 * 600),
    ):
        indexer.apply(messages(*batch))
        writes.clear()
        with store.transaction() as tx:
            refresh_analytical(tx, since)
            plans = [
                df._jdf.queryExecution().optimizedPlan().toString() for _, df in writes
            ]
    scans = re.findall(r"(.*)\n.*Relation \[.*sqrt_ratio_after", "\n".join(plans))
    assert {re.search(r"block_number#\d+L >= (\d+)", scan)[1] for scan in scans} == {
        "59",
        "600",
    }
    assert_rows_equal(
        store["pair_reference_ticks"],
        pair_median_tick(store).drop("swap_count", "median_tick"),
    )
    assert store["pair_reference_ticks"].first().reference_tick == 60


def test_heartbeat_only_stream_triggers_idle_timeout(spark, store, tmp_path):
    heartbeat_source = Backup(
        spark,
        write_tables(tmp_path, {"stream_messages": [Row(seq=1, msg_type="heartbeat")]}),
    )
    one_second = timedelta(seconds=1)
    with pytest.raises(TimeoutError):
        Indexer(store, views=[]).run(
            heartbeat_source.stream("stream_messages"),
            interval=one_second,
            idle_timeout=one_second,
        )
    assert spark.streams.active == []


def test_compacting_settled_events_preserves_snapshots(store, backup):
    block_numbers = collect_block_numbers(backup)
    with restore_from_backup(store, backup).transaction() as tx:
        refresh_operational(tx)
        before_compaction = tx.frozen()
        for boundary in (block_numbers[30], block_numbers[55]):
            compact_settled_events(tx, boundary)
        refresh_operational(tx)
        for name in OPERATIONAL_SNAPSHOTS:
            assert_rows_equal(tx[name], before_compaction[name])
        assert tx["settled_swaps"].count() <= tx["pool_keys"].count()
        delete_blocks(tx, block_numbers[55])
        assert SETTLED_BELOW_KEY in tx.properties
        delete_blocks(tx, block_numbers[54])
        assert SETTLED_BELOW_KEY not in tx.properties


def test_periodic_refresh_is_idempotent(store, backup, world):
    restore_from_backup(store, backup)
    for since in (
        None,
        get_head_timestamp(store) - 200_000,
        get_head_timestamp(store) - 200_000,
    ):
        with store.transaction() as tx:
            refresh_analytical(tx, since)
    for name in ROLLUP_TABLES:
        assert_rows_equal(store[name], getattr(expected_reports, name)(world))


@pytest.mark.parametrize(
    ("keep_vanished", "volumes"), [(False, [5, 9]), (True, [5, 7, 9])]
)
def test_rollup_drops_orphaned_hour_unless_keep_vanished_is_set(
    store, messages, keep_vanished, volumes
):
    name = "hourly_volume_by_token"
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, views=[])
    indexer.apply(
        messages(
            make_data_message(1, 6, make_pool_init_log(POOL), make_swap_log(5)),
            make_data_message(2, 12, make_swap_log(7)),
        )
    )
    with store.transaction() as tx:
        refresh_rollup(tx, name)
    indexer.apply(
        messages(
            make_invalidate_message(3, cursor=6),
            make_data_message(4, 18, make_swap_log(9)),
        )
    )
    for _ in range(2):
        with store.transaction() as tx:
            refresh_rollup(tx, name, since=7201, keep_vanished=keep_vanished)
        assert sorted(row.volume for row in collect_rows(store[name])) == volumes


def test_merge_pool_keys_is_idempotent(store, backup):
    restore_from_backup(store, backup)
    versions = []
    for _ in range(2):
        with store.transaction() as tx:
            merge_pool_keys(tx, backup["stream_messages"], IndexerConfig())
        versions.append(store.current)
    for name in ("pool_keys", "mev_resist_pool_keys"):
        assert_rows_equal(*(version[name] for version in versions))


def test_repeated_sync_does_not_commit(store, backup):
    sync_store(store, backup, backup["stream_messages"], IndexerConfig())
    version = store.version
    sync_store(store, backup, backup["stream_messages"], IndexerConfig())
    assert store.version == version


def test_sync_rejects_backup_with_dangling_references_or_duplicate_events(
    spark, store, tmp_path, world, messages
):
    invalid_backup = Backup(
        spark, write_tables(tmp_path, {"swaps": world["swaps"][:1] * 2})
    )
    with pytest.raises(
        IntegrityError,
        match="duplicate_event_id: 2 events, missing_block: 2 events, missing_pool",
    ):
        sync_store(store, invalid_backup, messages(), IndexerConfig())


@pytest.mark.parametrize(
    "command",
    [["sql", "SELECT 1"], ["refresh"], ["leftovers"]],
    ids=lambda args: args[0],
)
def test_commands_reject_non_store_directory(spark, tmp_path, command):
    with pytest.raises(FileNotFoundError, match="no store"):
        main([*command, "--store", str(tmp_path)], spark)


def test_timeline_and_audit_cover_all_fact_tables(spark, store, backup):
    sync_store(store, backup, backup["stream_messages"], IndexerConfig())
    event_count = sum(store[name].count() for name in FACT_TABLES)
    timeline_df = reports.event_keys(spark, store.root)
    assert timeline_df.count() == event_count and store["order_transfers"].count() > 0
    assert (
        timeline_df._jdf.queryExecution().executedPlan().toString().count("Window [")
        <= 2
    )
    audit_df = reports.store_integrity_audit(spark, store.root)
    assert audit_df.where("check_name = 'missing_block'").first().checked == event_count


def test_incomplete_export_cannot_be_opened_or_overwritten(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidebook.plans.backups.concurrently", lambda *_: 1 / 0)
    for expected_error in (ZeroDivisionError, FileExistsError):
        with pytest.raises(expected_error):
            export_store(store, tmp_path / "export")
    with pytest.raises(FileNotFoundError, match="unfinished"):
        Backup(spark, tmp_path / "export")


def test_node_bootstrapped_from_export_matches_full_replay(
    spark, tmp_path, backup, world, messages
):
    def run_cli(*arguments) -> None:
        main([str(argument) for argument in arguments], spark)

    sorted_messages = sorted(world["stream_messages"], key=lambda message: message.seq)
    cutoff_seq = next(
        message.seq
        for message in sorted_messages[20:]
        if message.get("cursor_order_key") and message.get("logs")
    )
    source_root, restored_root, export_dir, early_messages_dir, all_messages_dir = (
        tmp_path / name for name in ("first", "second", "export", "early", "all")
    )
    messages(*sorted_messages).where(f"seq <= {cutoff_seq}").write.parquet(
        str(early_messages_dir)
    )
    messages(*sorted_messages).write.json(str(all_messages_dir))
    contracts_path = tmp_path / "contracts.json"
    contracts_path.write_text(json.dumps(asdict(CONTRACTS)))

    run_cli(
        "sync",
        "--store",
        source_root,
        "--backup",
        backup.folder,
        "--messages",
        early_messages_dir,
        "--contracts",
        contracts_path,
    )
    run_cli("export", "--store", source_root, "--output", export_dir)
    run_cli(
        "index",
        "--store",
        restored_root,
        "--backup",
        export_dir,
        "--messages",
        all_messages_dir,
        "--format",
        "json",
    )
    run_cli(
        "sql",
        "SELECT * FROM twamm_order_updates",
        "--store",
        restored_root,
        "--output",
        tmp_path / "orders",
    )
    run_cli(
        "query",
        "pool_states",
        "--tables",
        restored_root,
        "--output",
        tmp_path / "states",
    )

    assert (
        min(
            message.seq
            for message in Store(spark, restored_root)[JOURNAL_TABLE].collect()
        )
        > cutoff_seq
    )
    expected_tables = replay(
        expected_streams.get_full_dump(world), world["stream_messages"]
    ).tables
    day_by_block = {
        block.block_number: block.block_time // DAY
        for block in expected_tables["blocks"]
    }
    name = "twamm_order_updates"
    expected_orders = [
        row.only(*TABLES[name].columns, block_date=day_by_block[row.block_number])
        for row in expected_tables[name]
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "orders")), expected_orders)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "states")),
        expected_reports.run_reference_sql("pool_states", expected_tables),
    )
