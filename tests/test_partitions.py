"""Test that batches and refreshes read and write only the affected partitions."""

import re
from datetime import date

import pytest

from tests.support.chain import (
    address,
    make_pool_init_log,
    make_data_message,
    encode_log,
    pool_key,
)
from tests.support.nodes import (
    BLOCKS_PER_DAY,
    POOL,
    SWAPS_ONLY_CONFIG,
    make_deposit_log,
    get_changed_partitions,
    corrupt_part,
    make_swap_log,
)
from tests.support.rows import assert_rows_equal, group, collect_rows
from tests.support.traffic import generate_table, measure_shuffle_bytes
from tidebook.config import DEFAULT_CONTRACTS as CONTRACTS, IndexerConfig
from tidebook.functions.times import DAY, HOUR
from tidebook.plans.analytical import refresh_analytical
from tidebook.plans.backups import restore_from_backup
from tidebook.plans.operational import refresh_operational
from tidebook.queries import jobs
from tidebook.sources.schemas import (
    ANALYTICAL_SNAPSHOTS,
    CHAIN_TABLES,
    OPERATIONAL_SNAPSHOTS,
    ROLLUP_TABLES,
)
from tidebook.sources.store import Store
from tidebook.sources.tables import Backup, register_views
from tidebook.streaming.indexer import Indexer
from tidebook.streaming.views import OperationalSnapshots, TickLiquidity

OTHER_POOL = pool_key(address(3), address(4), 0, 10, address(0))


@pytest.mark.parametrize("session", ["spark", "without_broadcasts"])
def test_copied_events_are_partitioned_by_block_date(
    request, tmp_path, backup, world, session
):
    spark = request.getfixturevalue(session)
    store = restore_from_backup(
        Store(spark, tmp_path / "store"),
        Backup(spark, backup.folder),
        ["blocks", "swaps"],
        copy=True,
    )
    day_by_block = {
        block.block_number: block.block_time // DAY for block in world["blocks"]
    }
    written_df = spark.read.parquet(f"{store.root}/data/swaps").select(
        "event_id", "block_date"
    )
    assert_rows_equal(
        written_df,
        [
            row.only("event_id", block_date=day_by_block[row.block_number])
            for row in world["swaps"]
        ],
    )
    assert (
        len(store.current.parts["swaps"])
        == len({day_by_block[row.block_number] for row in world["swaps"]})
        > 1
    )


def test_read_from_recent_block_prunes_older_partitions_of_copied_backup(
    store, backup, world
):
    restore_from_backup(store, backup, ["blocks", "swaps"], copy=True)
    start_block = max(row.block_number for row in world["swaps"])
    for part in store.current.parts["swaps"][:-1]:
        corrupt_part(store, part)
    expected = [
        row.only("event_id")
        for row in world["swaps"]
        if row.block_number == start_block
    ]
    assert_rows_equal(
        store.current.read("swaps", start_block).select("event_id"), expected
    )


def test_reorg_after_long_backlog_reads_only_affected_partition(store, messages):
    indexer = Indexer(store, views=[TickLiquidity()])
    blocks = [5 + day * BLOCKS_PER_DAY for day in range(3)]
    indexer.apply(
        messages(
            *(
                make_data_message(
                    block,
                    block,
                    make_pool_init_log(POOL),
                    make_deposit_log(POOL, 100, 2),
                )
                for block in blocks
            )
        )
    )
    for part in (
        part for name in CHAIN_TABLES for part in store.current.parts[name][:-1]
    ):
        corrupt_part(store, part)
    indexer.apply(
        messages(make_data_message(999, blocks[-1], make_deposit_log(POOL, 7, 2)))
    )
    assert sorted(
        row.net_liquidity_delta_diff for row in store["tick_liquidity"].collect()
    ) == [-207, 207]


def test_small_files_are_compacted_within_their_partition(store, messages, monkeypatch):
    monkeypatch.setattr("tidebook.plans.compaction.MERGE_AT", 2)
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, views=[])
    blocks = (5, BLOCKS_PER_DAY, BLOCKS_PER_DAY + 1)
    indexer.apply(
        messages(
            *(
                make_data_message(
                    block, block, make_pool_init_log(POOL), make_swap_log(block)
                )
                for block in blocks
            )
        )
    )
    first_day_path = store.current.parts["swaps"][0].path
    indexer.apply(messages(make_data_message(999, blocks[-1], make_swap_log(7))))
    assert [part.partition for part in store.current.parts["swaps"]] == [
        "1970-01-01",
        "1970-01-02",
    ]
    assert first_day_path in store.current.paths() and sorted(
        row.delta0 for row in store["swaps"].collect()
    ) == [5, 7, 144]


def test_sql_filters_by_block_date_when_backup_is_read_in_place(
    spark, store, backup, world, messages
):
    last_block = max(world["swaps"], key=lambda row: row.event_id).block_number
    (last_time,) = (
        block.block_time
        for block in world["blocks"]
        if block.block_number == last_block
    )
    new_messages = (
        make_data_message(
            day,
            last_block + 1 + day,
            make_pool_init_log(POOL),
            make_swap_log(1),
            block_time=last_time + day * DAY,
        )
        for day in (0, 1)
    )
    Indexer(restore_from_backup(store, backup), SWAPS_ONLY_CONFIG, views=[]).apply(
        messages(*new_messages)
    )
    corrupt_part(store, store.current.parts["swaps"][-1])

    register_views(store.current)
    day = date.fromordinal(date(1970, 1, 1).toordinal() + last_time // DAY)
    same_day_blocks = {
        block.block_number
        for block in world["blocks"]
        if block.block_time // DAY == last_time // DAY
    }
    expected = 1 + sum(row.block_number in same_day_blocks for row in world["swaps"])
    assert (
        spark.sql(
            f"SELECT count(delta0) FROM swaps WHERE block_date = '{day}'"
        ).first()[0]
        == expected
    )


def test_incremental_refresh_skips_old_files_and_matches_full_refresh_after_reorg(
    spark, store, messages, writes
):
    def make_activity_message(seq: int, block: int, *extra_logs):
        return make_data_message(
            seq,
            block,
            make_pool_init_log(POOL),
            make_swap_log(seq),
            make_pool_init_log(OTHER_POOL, 2),
            make_deposit_log(POOL, 10**9, 3),
            *extra_logs,
        )

    indexer = Indexer(store, views=[TickLiquidity()])
    today_start_block = 30 * BLOCKS_PER_DAY
    history = [
        make_activity_message(
            1,
            5,
            make_deposit_log(OTHER_POOL, 10**8, 4),
            make_swap_log(7, OTHER_POOL, 5),
        ),
        make_activity_message(2, 300),
        make_activity_message(3, today_start_block - 20),
    ]
    indexer.apply(
        messages(
            *history,
            make_activity_message(4, today_start_block + 9),
            make_activity_message(
                5, today_start_block + 30, make_deposit_log(OTHER_POOL, 10**9, 4)
            ),
        )
    )
    with store.transaction() as tx:
        refresh_analytical(tx)
    indexer.apply(
        messages(
            make_activity_message(6, today_start_block + 25),
            make_activity_message(7, today_start_block + 40),
        )
    )
    with pytest.raises(InterruptedError), store.transaction() as tx:
        refresh_analytical(tx)
        expected = {
            name: collect_rows(tx[name])
            for name in (*ROLLUP_TABLES, *ANALYTICAL_SNAPSHOTS, "tvl_totals")
        }
        raise InterruptedError

    before = store.current
    first_hour = 30 * DAY + 2 * HOUR
    parts = [
        part for name in (*CHAIN_TABLES, *ROLLUP_TABLES) for part in before.parts[name]
    ]
    old_parts = [part for part in parts if part.partition < "1970-01-20"]
    for part in old_parts:
        corrupt_part(store, part)
    writes.clear()
    with store.transaction() as tx:
        assert (
            refresh_analytical(tx, first_hour + 1, ticks=tx["tick_liquidity"])
            == first_hour
        )

    assert (
        len(old_parts) > 10
        and {part.path for part in old_parts} <= store.current.paths()
    )
    plan = dict(writes)["swap_totals"]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*block_date#\d+ >= 1970-01-31", plan)
    for name, rows in expected.items():
        start_hour = first_hour - DAY if name in ROLLUP_TABLES else None
        assert_rows_equal(
            store.current.read(name, start_hour),
            [row for row in rows if not start_hour or row.hour >= start_hour],
        )


def test_incremental_refresh_job_preserves_older_hours(spark, backup, monkeypatch):
    name, refreshes = "hourly_volume_by_token", []

    def refresh_with_sentinel(tx, **options):
        before = tx.frozen()
        first_hour = refresh_analytical(tx, **options)
        if first_hour is None:
            tx.replace(
                name, tx[name].selectExpr("* EXCEPT (swap_count)", "-1 AS swap_count")
            )
        refreshes.append((first_hour, before, tx))
        return first_hour

    monkeypatch.setattr(jobs, "refresh_analytical", refresh_with_sentinel)
    rows = collect_rows(
        jobs.refresh_analytical_since(spark, backup.folder).where(
            "rollup_name = 'volume'"
        )
    )
    assert set(group(rows, "refreshed", lambda row: row.swap_count == -1)) == {
        (True, False),
        (False, True),
    }
    first_hour, before, after = refreshes[-1]
    assert {
        part.path
        for name in ROLLUP_TABLES
        for part in before.parts[name]
        if part.low < first_hour
    } <= after.paths()


def test_missing_snapshots_do_not_trigger_full_rollup_refresh(store, backup, world):
    since = max(block.block_time for block in world["blocks"]) - DAY
    with restore_from_backup(store, backup).transaction() as tx:
        refresh_analytical(tx)
        full_refresh = tx.frozen()
        tx.parts = {
            name: parts
            for name, parts in tx.parts.items()
            if name in ROLLUP_TABLES or name in store
        }
        assert refresh_analytical(tx, since) == since - since % HOUR
        for name in ANALYTICAL_SNAPSHOTS:
            assert_rows_equal(
                tx[name], full_refresh[name], absolute=float(name == "market_depth")
            )


def create_indexer_with_forty_pools(store, messages) -> tuple[Indexer, list]:
    pools = [
        pool_key(address(1), address(2), fee, 0, CONTRACTS.twamm) for fee in range(40)
    ]
    logs = [encode_log("extension_registrations", 999, extension=CONTRACTS.twamm)]
    for i, pool in enumerate(pools):
        execution_log = encode_log(
            "twamm_virtual_order_executions", 100 + i, pool_id=pool.pool_id
        )
        logs += [
            make_pool_init_log(pool, i),
            execution_log,
            make_deposit_log(pool, 5, 200 + i),
        ]
    indexer = Indexer(
        store, views=[TickLiquidity(), OperationalSnapshots(IndexerConfig())]
    )
    indexer.apply(messages(make_data_message(1, 10, *logs)))
    return indexer, pools


def test_append_only_batch_reads_only_buckets_of_affected_pools(spark, store, messages):
    indexer, pools = create_indexer_with_forty_pools(store, messages)
    keys_df = spark.createDataFrame(
        [[pool.pool_key_hash] for pool in (pools[7], OTHER_POOL)],
        "pool_key_hash string",
    )
    affected_buckets = store.current.partitions_of("pool_states", keys_df)
    snapshots = ("pool_states", "twamm_pool_states")
    unaffected_parts = [
        part
        for name in snapshots
        for part in store.current.parts[name]
        if part.partition not in affected_buckets
    ]
    for part in unaffected_parts:
        corrupt_part(store, part)

    indexer.apply(
        messages(
            make_data_message(
                2,
                11,
                make_swap_log(3, pools[7]),
                make_pool_init_log(OTHER_POOL, 2, tick=-4),
            )
        )
    )
    pool_states, twamm_states = (
        store.current.read_keys(name, keys_df).collect() for name in snapshots
    )
    assert len(unaffected_parts) >= 12 and sorted(row.tick for row in pool_states) == [
        -4,
        3,
    ]
    assert [row.last_event_id >> 32 for row in twamm_states] == [11]


def test_single_block_batch_rewrites_and_validates_only_affected_pool(
    store, messages, monkeypatch
):
    indexer, pools = create_indexer_with_forty_pools(store, messages)
    before, validated_counts = store.current, {}
    with monkeypatch.context() as patch:
        patch.setattr(
            "tidebook.plans.operational.require_unique_keys",
            lambda tables, names: validated_counts.update(
                {name: tables[name].count() for name in names}
            ),
        )
        indexer.apply(
            messages(
                make_data_message(
                    2,
                    11 + BLOCKS_PER_DAY,
                    make_swap_log(3, pools[7]),
                    make_deposit_log(pools[7], 5, 2),
                )
            )
        )
    rewritten_counts = {
        name: len(get_changed_partitions(before, store.current, name))
        for name in OPERATIONAL_SNAPSHOTS
    }
    assert list(rewritten_counts.values()) == [1, 1, 0, 0] and validated_counts == {
        "pool_states": 1,
        "twamm_pool_states": 1,
    }
    assert len(before.parts["pool_states"]) == len(before.parts["tick_liquidity"]) == 8
    assert (
        1 <= len(get_changed_partitions(before, store.current, "tick_liquidity")) <= 2
    )
    assert get_changed_partitions(before, store.current, "position_updates") == {
        "1970-01-02"
    }

    with store.transaction() as tx:
        refresh_operational(tx)
        for name in OPERATIONAL_SNAPSHOTS:
            assert_rows_equal(store[name], tx[name])


def test_partitioned_write_avoids_per_row_overhead_for_repeated_keys(spark, store):
    name = "hourly_tvl_delta_by_token"
    input_df = generate_table(spark, name, pools=500, hours=24).drop("block_time")
    with store.transaction() as tx:
        shuffle_bytes = measure_shuffle_bytes(spark, lambda: tx.replace(name, input_df))
    assert (shuffle_bytes + sum(part.size for part in store.current.parts[name])) / (
        500 * 24
    ) < 60
    assert_rows_equal(store[name], input_df)
