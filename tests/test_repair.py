"""Test detection and per-partition repair of rollups that have drifted from their source events."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support.chain import make_pool_init_log, make_data_message
from tests.support.nodes import (
    BLOCKS_PER_DAY,
    POOL,
    make_deposit_log,
    get_changed_partitions,
    corrupt_part,
    make_swap_log,
)
from tests.support.rows import assert_rows_equal, collect_rows
from tests.support.traffic import measure_shuffle_bytes, append_hourly_swaps
from tidebook.cli import main
from tidebook.config import IndexerConfig
from tidebook.functions.times import DAY, to_utc_date
from tidebook.plans.backups import restore_from_backup
from tidebook.plans.repair import (
    DRIFT_CONDITION,
    ROLLUP_FACTS,
    repair_rollups,
    detect_rollup_drift,
)
from tidebook.sources.schemas import ROLLUP_TABLES
from tidebook.sources.store import Store
from tidebook.streaming.indexer import Indexer

VOLUME_ROLLUP = "hourly_volume_by_token"


def collect_drift_by_day(
    drift_df, rollup_name: str = VOLUME_ROLLUP
) -> dict[int, tuple]:
    count_columns = ("intact_rows", "missing_rows", "stale_rows", "wrong_rows")
    return {
        row.day: tuple(row.only(*count_columns).values())
        for row in collect_rows(drift_df)
        if row.rollup_name == rollup_name
    }


def test_repair_reads_only_requested_days_and_overwrites_only_drifted_partitions(
    store, messages
):
    def make_message_for_day(seq: int, day: int, swap_amount: int):
        return make_data_message(
            seq,
            day * BLOCKS_PER_DAY + 5,
            make_pool_init_log(POOL),
            make_swap_log(swap_amount),
            make_deposit_log(POOL, 1000, 2),
        )

    indexer = Indexer(
        store, IndexerConfig(routes=("swaps", "position_updates")), views=[]
    )
    indexer.apply(
        messages(*(make_message_for_day(day + 1, day, 10) for day in (0, 1, 2, 3, 5)))
    )
    with store.transaction() as tx:
        repair_rollups(tx)
    # The reorg updates day 2, deletes day 3, inserts day 4 and replays day 5 unchanged.
    indexer.apply(
        messages(
            make_message_for_day(7, 2, 20),
            make_message_for_day(8, 4, 40),
            make_message_for_day(9, 5, 10),
        )
    )

    before = store.current
    repair_days = [date(1970, 1, 1 + day) for day in (1, 2, 3, 4)]
    for part in (
        part
        for name in ("blocks", *ROLLUP_FACTS, *ROLLUP_TABLES)
        for part in before.parts[name]
    ):
        if date.fromisoformat(part.partition) not in repair_days:
            corrupt_part(store, part)
    with store.transaction() as tx:
        drift_df = repair_rollups(tx, repair_days)

    assert collect_drift_by_day(drift_df) == {
        1: (1, 0, 0, 0),
        2: (0, 0, 0, 1),
        3: (0, 0, 1, 0),
        4: (0, 1, 0, 0),
    }
    assert get_changed_partitions(before, store.current, VOLUME_ROLLUP) == {
        day.isoformat() for day in repair_days[1:]
    }
    assert {row.token: row.delta for row in collect_rows(store["tvl_totals"])} == {
        POOL.token0: 5090,
        POOL.token1: -90,
    }
    assert (
        detect_rollup_drift(store.current, repair_days).where(DRIFT_CONDITION).isEmpty()
    )


def test_repair_command_removes_duplicates_when_backup_is_read_in_place(
    spark, store, backup, world
):
    with restore_from_backup(store, backup).transaction() as tx:
        repair_rollups(tx)
        expected = collect_rows(tx[VOLUME_ROLLUP])
        day = date.fromordinal(
            date(1970, 1, 1).toordinal() + max(row.hour for row in expected) // DAY
        )
        tx.append(
            VOLUME_ROLLUP, tx[VOLUME_ROLLUP].where(to_utc_date("hour") == lit(day))
        )

    command = ["repair", "--store", store.root, "--days", day.isoformat(), "1999-12-31"]
    main([*command, "--dry-run"], spark)
    assert Store(spark, store.root).version == store.version
    main(command, spark)
    repaired = Store(spark, store.root).current
    assert_rows_equal(repaired[VOLUME_ROLLUP], expected)
    assert [
        name
        for name in repaired.parts
        if repaired.parts[name] != store.current.parts[name]
    ] == [VOLUME_ROLLUP]
    assert get_changed_partitions(store.current, repaired, VOLUME_ROLLUP) == {
        day.isoformat()
    }


def test_partial_repair_raises_if_rollups_were_never_built(store):
    with pytest.raises(
        ValueError, match="must first be built"
    ), store.transaction() as tx:
        repair_rollups(tx, [date(1970, 1, 1)])


def test_drift_detection_does_not_shuffle_pool_key_per_hourly_row(spark, store):
    with store.transaction() as tx:
        swap_count = append_hourly_swaps(tx, pools=1000, hours=24)
        drift_by_day = {}
        repair_rollups(tx)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: drift_by_day.update(
                collect_drift_by_day(detect_rollup_drift(store.current))
            ),
        )
        / swap_count
        < 550
    )
    assert drift_by_day == {0: (swap_count, 0, 0, 0)}
