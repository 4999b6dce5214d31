"""Tests that the pool warehouse loads incrementally from a store, preserves bucketing and avoids skew."""

import pytest

from tests.support.chain import address, make_pool_init_log, make_data_message, pool_key
from tests.support.nodes import (
    BLOCKS_PER_DAY,
    make_deposit_log,
    corrupt_part,
    make_swap_log,
)
from tests.support.rows import assert_rows_equal, collect_rows
from tidebook.analytics.pools import STATE_FACTS, colocated_pool_states, pool_states
from tidebook.cli import main
from tidebook.config import IndexerConfig
from tidebook.sources.warehouse import PoolWarehouse
from tidebook.streaming.indexer import Indexer

POOLS = [pool_key(address(1), address(2), fee, 10, address(0)) for fee in range(21)]


def make_busy_block(seq: int, block: int, pools):
    logs = [
        log
        for index, pool in enumerate(pools)
        for log in (
            make_pool_init_log(pool, index),
            make_swap_log(seq, pool, 100 + index),
            make_deposit_log(pool, seq, 200 + index),
        )
    ]
    return make_data_message(seq, block, *logs)


def compute_pool_states(warehouse: PoolWarehouse):
    return warehouse.by_pool(colocated_pool_states, for_busy=pool_states)


def test_update_handles_reorg_without_reading_older_events(
    without_broadcasts, store, messages, tmp_path
):
    indexer = Indexer(store, IndexerConfig(routes=STATE_FACTS), views=[])
    recent_block = 3 * BLOCKS_PER_DAY
    indexer.apply(
        messages(
            make_busy_block(1, 5, POOLS[:20]),
            make_busy_block(2, recent_block, POOLS[:10]),
        )
    )
    initial = PoolWarehouse.write(
        store.current, tmp_path / "by_pool", STATE_FACTS, buckets=2, reorg_depth=10
    )
    initial_states = collect_rows(pool_states(store))

    indexer.apply(
        messages(
            make_busy_block(3, recent_block, POOLS[5:8]),
            make_busy_block(4, recent_block + 1, POOLS[19:]),
        )
    )
    expected = collect_rows(pool_states(store))
    for name in STATE_FACTS:
        corrupt_part(store, store.current.parts[name][0])
    updated = initial.update(store.current)

    assert updated.loads[0] == initial.loads[0] and [
        load.last_block for load in updated.loads
    ] == [5, recent_block + 1]
    reopened = PoolWarehouse(without_broadcasts, tmp_path / "by_pool")
    assert_rows_equal(compute_pool_states(reopened), expected)
    assert (
        "Exchange"
        not in colocated_pool_states(reopened.ordinary)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert_rows_equal(compute_pool_states(initial), initial_states)


def test_update_moves_newly_skewed_pool_out_of_buckets(
    spark, store, messages, tmp_path
):
    indexer = Indexer(store, IndexerConfig(routes=("swaps",)), views=[])
    warehouse_dir = str(tmp_path / "by_pool")
    command = [
        "warehouse",
        "--tables",
        store.root,
        "--output",
        warehouse_dir,
        "--facts",
        "swaps",
        "--buckets",
        "4",
    ]
    indexer.apply(messages(make_busy_block(1, 5, POOLS)))
    main(command, spark)
    initial = PoolWarehouse(spark, warehouse_dir)
    assert initial.busy["swaps"].isEmpty()

    indexer.apply(
        messages(
            make_data_message(
                2, 6, *(make_swap_log(7, POOLS[0], index) for index in range(50))
            )
        )
    )
    main(command, spark)
    with pytest.raises(FileExistsError):
        initial.update(store.current)
    updated = PoolWarehouse(spark, warehouse_dir)
    assert [row.pool_key_hash for row in updated.busy["pool_keys"].collect()] == [
        POOLS[0].pool_key_hash
    ]
    assert (updated.busy["swaps"].count(), updated.ordinary["swaps"].count()) == (
        51,
        20,
    )
