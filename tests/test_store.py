"""Tests for the store: atomic commits, correct deletes and upserts, and safe compaction and cleanup."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tests.support.rows import Row, collect_rows, to_arrow, write_tables
from tidebook.plans import compaction
from tidebook.plans.compaction import MERGE_AT, compact
from tidebook.plans.validation import IntegrityError, require_unique_keys
from tidebook.sources.store import MIN_BUCKETS, Store


def blocks(spark, *numbers):
    return spark.createDataFrame(
        to_arrow("blocks", [Row(block_number=number) for number in numbers])
    )


def collect_block_numbers(tables) -> list[int]:
    return sorted(row.block_number for row in tables["blocks"].collect())


def create_oracle_states_df(spark, timestamp_by_pool: dict[str, int]):
    rows = [
        Row(pool_key_hash=pool, last_snapshot_block_timestamp=timestamp)
        for pool, timestamp in timestamp_by_pool.items()
    ]
    return spark.createDataFrame(to_arrow("oracle_pool_states", rows))


def test_writes_are_invisible_until_commit_and_old_versions_stay_readable(spark, store):
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, 1, 2))
        assert collect_block_numbers(tx) == [1, 2]
        assert collect_block_numbers(Store(spark, store.root)) == []
    reader = Store(spark, store.root)
    with store.transaction() as tx:
        tx.replace("blocks", blocks(spark, 3))
    assert collect_block_numbers(reader) == [1, 2]
    assert collect_block_numbers(Store(spark, store.root)) == [3]


def test_failed_transaction_rolls_back_and_removes_its_files(spark, store, tmp_path):
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, 1, 2))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(
        IntegrityError, match="blocks has several rows"
    ), store.transaction() as tx:
        tx.truncate("blocks", 2)
        tx.append("blocks", blocks(spark, 1))
        require_unique_keys(tx, ["blocks"])
    assert (
        collect_block_numbers(store)
        == collect_block_numbers(Store(spark, store.root))
        == [1, 2]
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_stale_writer_cannot_overwrite_newer_commit(spark, store):
    stale_writer = Store(spark, store.root)
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, 1))
    with pytest.raises(
        RuntimeError, match="another writer"
    ), stale_writer.transaction() as tx:
        tx.append("blocks", blocks(spark, 2))
    assert collect_block_numbers(Store(spark, store.root)) == [1]


def test_compaction_bounds_part_count_and_preserves_rows_after_append_and_truncate(
    spark, store
):
    rng, expected_blocks = Random(5), [0]
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, 0), high=0)
        for _ in range(2 * MERGE_AT + 2):
            cutoff = max(expected_blocks[-1] + rng.choice([1, 1, 0, -3]), 1)
            expected_blocks = [
                number for number in expected_blocks if number < cutoff
            ] + [cutoff, cutoff + 1]
            tx.truncate("blocks", cutoff)
            tx.append(
                "blocks",
                blocks(spark, cutoff, cutoff + 1),
                *rng.choice([(cutoff, cutoff + 1), (None, None)]),
            )
            compact(tx)
    assert collect_block_numbers(Store(spark, store.root)) == expected_blocks
    assert store.current.read("blocks", start=expected_blocks[-3]).count() == 3
    assert len(store.current.parts["blocks"]) < MERGE_AT


def test_large_parts_are_not_rewritten(spark, store, monkeypatch):
    monkeypatch.setattr(compaction, "MERGE_AT", 2)
    monkeypatch.setattr(compaction, "SMALL_PART_BYTES", 20_000)
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, *range(10_000)))
        (large_part_path,) = tx.paths()
        for number in (10_000, 10_001):
            tx.append("blocks", blocks(spark, number))
        compact(tx)
    assert large_part_path in store.current.paths() and len(store.current.paths()) == 2
    assert collect_block_numbers(store) == list(range(10_002))


def test_replace_keys_upserts_and_deletes_with_one_part_per_partition(spark, store):
    rng, expected, name = Random(6), {}, "oracle_pool_states"
    for step in range(8):
        deleted_keys, upserts = rng.sample("abcdefgh", 3), dict.fromkeys(
            rng.sample("abcdefgh", 3), -step
        )
        expected = {
            **{
                pool: timestamp
                for pool, timestamp in expected.items()
                if pool not in deleted_keys
            },
            **upserts,
        }
        keys_df = create_oracle_states_df(
            spark, dict.fromkeys([*deleted_keys, *upserts], 0)
        ).select("pool_key_hash")
        with store.transaction() as tx:
            tx.replace_keys(name, keys_df, create_oracle_states_df(spark, upserts))
        assert sorted(
            tuple(row.values()) for row in collect_rows(store[name])
        ) == sorted(expected.items())
    assert len(store.current.parts[name]) == len(
        store.current.partitions_of(name, store[name])
    )


def test_cleanup_removes_only_superseded_parts_written_by_same_instance(
    spark, store, tmp_path
):
    backup_path = (
        write_tables(tmp_path, {"blocks": [Row(block_number=1)]}) / "blocks.parquet"
    )
    with store.transaction() as tx:
        tx.attach("blocks", str(backup_path))
        tx.append("blocks", blocks(spark, 2))
    reopened = Store(spark, store.root, retention=timedelta(0))
    for number in range(3, 9):
        with reopened.transaction() as tx:
            tx.replace("blocks", blocks(spark, number))
    assert len(list((tmp_path / "store/data/blocks").iterdir())) == 1 + 1
    assert collect_block_numbers(store) == [1, 2]
    assert collect_block_numbers(Store(spark, store.root)) == [8]
    assert reopened.leftovers() == [
        f"{store.root}/{Path(store.current.parts['blocks'][1].path).parent}"
    ]


def test_snapshot_stays_readable_across_commits_within_retention(spark, store):
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, 1))
    reader = Store(spark, store.root)
    with store.transaction() as tx:
        tx.replace("blocks", blocks(spark, 2))
    for number in range(100):
        with store.transaction() as tx:
            tx.properties["commit"] = number
    assert collect_block_numbers(reader) == [1] and store.leftovers() == []

    store.retention = timedelta(0)
    assert store.leftovers() == [
        f"{store.root}/{Path(path).parent}" for path in reader.current.paths()
    ]
    with store.transaction():
        pass
    assert store.leftovers() == [] and collect_block_numbers(
        Store(spark, store.root)
    ) == [2]


def test_concurrent_transactions_require_disjoint_writes(spark, store):
    with store.transaction() as outer_tx:
        outer_tx.replace("oracle_pool_states", create_oracle_states_df(spark, {"a": 1}))
        with store.transaction() as inner_tx:
            inner_tx.append("blocks", blocks(spark, 1))
        assert collect_block_numbers(outer_tx) == []
    with pytest.raises(
        RuntimeError, match="has changed blocks"
    ), store.transaction() as outer_tx:
        outer_tx.truncate("blocks", 0)
        with store.transaction() as inner_tx:
            inner_tx.append("blocks", blocks(spark, 2))
    reopened = Store(spark, store.root)
    assert (
        collect_block_numbers(reopened),
        reopened["oracle_pool_states"].count(),
    ) == ([1, 2], 1)


@pytest.fixture
def ticks(spark):
    liquidity_exprs = "1 AS net_liquidity_delta_diff", "1 AS total_liquidity_on_tick"
    return spark.range(100_000).selectExpr(
        "'pool' AS pool_key_hash", "int(id) AS tick", *liquidity_exprs
    )


def test_small_upsert_reads_and_rewrites_one_size_bounded_partition(
    store, tmp_path, ticks, writes, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_BUCKET_BYTES", 30_000)
    name, store.retention = "tick_liquidity", timedelta(0)
    with store.transaction() as tx:
        tx.replace(name, ticks)
        compact(tx)
    parts_before = set(store.current.parts[name])
    assert (
        len(parts_before) == store.current.buckets(name) > 2 * MIN_BUCKETS
        and max(part.size for part in parts_before) < 30_000
    )

    update_df = ticks.where("tick = 5").replace(1, 2, "total_liquidity_on_tick")
    with store.transaction() as tx:
        tx.replace_keys(name, update_df.select("pool_key_hash", "tick"), update_df)
        compact(tx)
    (replaced_part,), (_, rewritten_df) = (
        parts_before - set(store.current.parts[name]),
        writes[-1],
    )
    assert (
        len(rewritten_df.inputFiles()) == 1
        and replaced_part.path in rewritten_df.inputFiles()[0]
    )
    assert (
        not (tmp_path / "store" / replaced_part.path).exists()
        and store.leftovers() == []
    )
    assert tuple(
        store[name].selectExpr("count(*)", "sum(total_liquidity_on_tick)").first()
    ) == (100_000, 100_001)


def test_partition_overwritten_after_reopen_is_reported_as_unreferenced(
    spark, store, ticks
):
    with store.transaction() as tx:
        tx.replace("tick_liquidity", ticks)
    reopened = Store(spark, store.root, retention=timedelta(0))
    with reopened.transaction() as tx:
        tx.overwrite("tick_liquidity", {"3"}, ticks.limit(0))
    assert reopened.leftovers() == [
        f"{store.root}/{store.current.parts['tick_liquidity'][3].path}"
    ]


def test_store_is_readable_after_move(spark, store, tmp_path):
    with store.transaction() as tx:
        tx.append("blocks", blocks(spark, 1))
    assert collect_block_numbers(
        Store(spark, Path(tmp_path / "store").rename(tmp_path / "moved"))
    ) == [1]
