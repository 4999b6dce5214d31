"""Tests for compacting settled events down to those required by the operational snapshots."""

from tests.support.rows import assert_rows_equal
from tests.support.traffic import measure_shuffle_bytes, append_hourly_swaps
from tidebook.plans.operational import compact_settled_events


def test_compaction_preserves_hashes_and_addresses_while_shuffling_less_than_their_hex_size(
    spark, store
):
    with store.transaction() as tx:
        swap_count = append_hourly_swaps(tx, pools=4000, hours=1)
        assert (
            measure_shuffle_bytes(spark, lambda: compact_settled_events(tx, below=1))
            / swap_count
            < 2 * 66 + 2 * 42
        )
    assert_rows_equal(store["settled_swaps"], store["swaps"])
