"""Tests that unique key validation is exact and avoids shuffling the keys of a valid table."""

import pytest

from tests.support.traffic import generate_table, measure_shuffle_bytes
from tidebook.plans.validation import IntegrityError, require_unique_keys
from tidebook.session import write_scratch

VOLUME_ROLLUP = "hourly_volume_by_token"


def test_unique_key_check_shuffles_few_bytes_per_row_for_valid_table(spark):
    tables = {
        VOLUME_ROLLUP: write_scratch(
            generate_table(spark, VOLUME_ROLLUP, pools=500, hours=100)
        )
    }
    assert (
        measure_shuffle_bytes(spark, lambda: require_unique_keys(tables, tables))
        / (500 * 100)
        < 5
    )


@pytest.mark.parametrize(
    "hour", ["3600 * (block - 70)", "block", "3600 * nullif(block, 0)"]
)
def test_unique_key_check_rejects_only_true_duplicates(spark, hour):
    df = generate_table(
        spark, VOLUME_ROLLUP, pools=2, hours=140, hour=f"timestamp_seconds({hour})"
    )
    require_unique_keys({VOLUME_ROLLUP: df}, [VOLUME_ROLLUP])
    with pytest.raises(IntegrityError, match=f"{VOLUME_ROLLUP} has several rows"):
        require_unique_keys({VOLUME_ROLLUP: df.union(df.limit(1))}, [VOLUME_ROLLUP])
