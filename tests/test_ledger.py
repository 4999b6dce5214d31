"""Test that the rollups in a refresh share one compact shuffle and match independently computed rollups."""

import pytest

from tests.support.rows import assert_rows_equal
from tests.support.traffic import measure_shuffle_bytes, append_hourly_swaps
from tidebook.analytics.ledger import open_ledger
from tidebook.operators.shuffles import pack_columns, unpack_columns
from tidebook.plans.analytical import ROLLUP_QUERIES, refresh_analytical
from tidebook.plans.validation import IntegrityError
from tidebook.session import write_scratch


def test_refresh_does_not_reshuffle_pool_and_token_columns_per_rollup(spark, store):
    with store.transaction() as tx:
        swap_count = append_hourly_swaps(tx, pools=1000, hours=24)
        assert (
            measure_shuffle_bytes(spark, lambda: refresh_analytical(tx)) / swap_count
            < 300
        )
    assert (
        store["hourly_tvl_delta_by_token"].count()
        == 2 * store["hourly_price_data"].count()
        == 2 * swap_count
    )


def test_sharding_days_and_salting_hot_pairs_preserves_rollups(backup, monkeypatch):
    monkeypatch.setattr("tidebook.operators.shuffles.MAX_ROWS_PER_TASK", 12)
    salts_by_pair = {
        pair_hash: 2
        for (pair_hash,) in pack_columns(backup["pool_keys"])
        .selectExpr("xxhash64(token0, token1)")
        .take(2)
    }
    monkeypatch.setattr(
        "tidebook.analytics.ledger.hot_key_salts", lambda *_: salts_by_pair
    )
    with open_ledger(backup, write_scratch) as ledger_df:
        day_shards_df = ledger_df.selectExpr(
            "unix_seconds(hour) div 86400 AS day", "shard"
        ).distinct()
        assert day_shards_df.count() > day_shards_df.select("day").distinct().count()
        for rollup in ROLLUP_QUERIES.values():
            assert_rows_equal(rollup(backup, ledger_df), rollup(backup))
    assert not ledger_df.storageLevel.useMemory


def test_refresh_rejects_duplicate_pool_key_instead_of_double_counting_swaps(store):
    with pytest.raises(IntegrityError, match="several rows"), store.transaction() as tx:
        append_hourly_swaps(tx, pools=2, hours=2)
        tx.append("pool_keys", tx["pool_keys"].limit(1))
        refresh_analytical(tx)


def test_packed_strings_round_trip_without_collisions(spark):
    values = [
        None,
        "",
        "0x",
        "0x0",
        "0x00",
        "0xab",
        "0xAB",
        "0Xab",
        "0xabc",
        "0x0abc",
        "0xzz",
        "0xab\n",
        "\0",
        "é",
    ]
    packed_df = pack_columns(
        spark.createDataFrame([[value] for value in values], "token string")
    )
    assert [
        row.token for row in unpack_columns(packed_df).collect()
    ] == values and packed_df.distinct().count() == len(values)
