"""Test the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, sequence, spark_partition_id

from tests.support.chain import address, make_data_message, encode_log, pool_key
from tests.support.rows import Row, assert_rows_equal, create_input_dfs
from tidebook.analytics.pools import latest_swaps
from tidebook.analytics.rollups import hourly_volume_by_token
from tidebook.config import DEFAULT_CONTRACTS
from tidebook.ingest import backlog
from tidebook.ingest.logs import validate_logs
from tidebook.ingest.pools import resolve_pools
from tidebook.operators.joins import hot_key_salts, lookup_join, salted_lookup_join
from tidebook.operators.ordered import BY_BLOCK, running_sum, with_running_aggregates
from tidebook.plans.analytical import refresh_analytical
from tidebook.plans.backups import restore_from_backup
from tidebook.queries import raw, reports
from tidebook.session import materialize, get_shared_folder
from tidebook.sources.store import Store
from tidebook.sources.tables import Backup, BlockRange, with_hour
from tidebook.sources.warehouse import PoolWarehouse

NUM_ROWS = 120_000


@pytest.fixture
def large_cluster(spark):
    """Return a session that simulates large data by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture
def lopsided(large_cluster):
    """Return a skewed DataFrame in which one hot key accounts for a third of the rows."""
    key_expr = "string(IF(id % 3 = 0, -1, id % 1000)) AS key"
    return large_cluster.range(NUM_ROWS, numPartitions=16).selectExpr(
        key_expr, "id * 100 AS block_number"
    )


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    return (
        max(row["count"] for row in df.groupBy(spark_partition_id()).count().collect())
        / NUM_ROWS
    )


def test_running_sum_distributes_hot_key_across_partitions(lopsided):
    sums_df = with_running_aggregates(
        lopsided, ["key"], BY_BLOCK, so_far=running_sum(lit(1))
    )
    assert max_partition_fraction(sums_df.where("so_far > 0")) < 0.05


def test_salted_lookup_join_distributes_hot_key_and_preserves_rows(
    large_cluster, lopsided
):
    lookup_df = large_cluster.range(-1, 900).selectExpr(
        "string(id) AS key", "id AS value"
    )
    joined_df = salted_lookup_join(
        lopsided, lookup_df, ["key"], spread_by=["block_number"], how="left"
    )
    assert max_partition_fraction(joined_df) < 0.07
    assert_rows_equal(
        joined_df.groupBy("key", "value").count(),
        lopsided.join(lookup_df, "key", "left").groupBy("key", "value").count(),
    )


def test_salted_key_count_scales_with_shuffle_partitions(large_cluster):
    large_cluster.conf.set("spark.sql.shuffle.partitions", "100")
    assert (
        len(
            hot_key_salts(
                large_cluster.range(NUM_ROWS).selectExpr("id % 50 AS key"), ["key"]
            )
        )
        == 50
    )


def test_resolve_pools_avoids_skew_from_hot_pool_and_logs_without_pool(large_cluster):
    keys = [pool_key(address(1), address(2), fee, 1, address(0)) for fee in range(300)]
    logs = [encode_log("swaps", pool_id=key.pool_id) for key in keys + keys[:1] * 300]
    logs += [encode_log("position_transfers")] * 300
    tables = create_input_dfs(
        large_cluster, pool_keys=keys, stream_messages=[make_data_message(1, 1, *logs)]
    )
    messages_df = (
        tables["stream_messages"]
        .withColumn("seq", explode(sequence(lit(1), lit(32))))
        .repartition(32)
    )
    routes = ["swaps", "position_transfers"]
    validated_df = validate_logs(messages_df, DEFAULT_CONTRACTS, routes)
    resolved_df = resolve_pools(
        validated_df, tables["pool_keys"], None, DEFAULT_CONTRACTS, routes
    ).where("reason IS NULL")
    partition_sizes = [
        row["count"]
        for row in resolved_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32 * len(logs) and max(partition_sizes) < 0.06 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    "query",
    [raw.decode_twamm_orders, raw.twamm_order_accounts],
    ids=lambda query: query.__name__,
)
def test_wide_logs_column_is_scanned_once(spark, sample, query, monkeypatch):
    plans = []
    monkeypatch.setattr(
        backlog,
        "write_scratch",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    plans.append(get_physical_plan(query(spark, sample)))
    assert len(re.findall(r"FileScan parquet \[[^]]*logs#", "".join(plans))) == 1


def test_refresh_detects_hot_keys_once_per_table_and_materializes_hour_lookup_once(
    without_broadcasts, sample, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        "tidebook.sources.tables.hot_key_salts",
        lambda df, on: calls.append(df.columns[-1]) or {},
    )
    monkeypatch.setattr(
        "tidebook.sources.tables.materialize", lambda df: calls.append("hours") or df
    )
    store = restore_from_backup(
        Store.scratch(without_broadcasts, "refreshed"),
        Backup(without_broadcasts, sample),
    )
    with store.transaction() as tx:
        refresh_analytical(tx)
    assert sorted(calls) == ["amount1", "delta1", "hours", "liquidity_after"]


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(
    large_cluster, lopsided
):
    large_cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    last_blocks_df = lopsided.groupBy("key").agg(F.max("block_number").alias("end"))
    ages_df = (
        lookup_join(lopsided, last_blocks_df, ["key"])
        .groupBy("key")
        .agg(expr("sum(end - block_number)"))
    )
    ages_df.collect()
    assert "skew=true" in get_physical_plan(ages_df)


@pytest.mark.parametrize(
    "query",
    [
        reports.hourly_volume_by_token,
        reports.pair_median_tick,
        reports.pool_states,
        raw.decode_twamm_orders,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_with_and_without_broadcast_joins(
    spark, large_cluster, sample, query
):
    assert_rows_equal(query(large_cluster, sample), query(spark, sample))


@pytest.mark.parametrize(
    "query",
    [
        raw.decode_swaps,
        raw.decode_admin_events,
        reports.hourly_price_data,
        reports.market_depth,
        reports.pool_fee_apr,
    ],
    ids=lambda query: query.__name__,
)
def test_core_queries_avoid_python_udfs_and_use_equi_joins(spark, sample, query):
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop",
        get_physical_plan(query(spark, sample)),
    )


@pytest.mark.parametrize(
    ("runs", "threshold", "shuffles"),
    [(1000, "1", False), (0, "1", True), (1000, "-1", True)],
)
def test_hour_lookup_is_exact_and_avoids_shuffle_when_broadcast(
    large_cluster, monkeypatch, runs, threshold, shuffles
):
    large_cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr("tidebook.sources.tables.MAX_BROADCAST_RUNS", runs)
    events_df = large_cluster.range(1000).selectExpr("id AS block_number")
    blocks_df = events_df.where("block_number % 7 != 0").withColumn(
        "block_time", expr("timestamp_seconds(100 * block_number)")
    )
    result_df = with_hour(events_df, {"blocks": blocks_df})
    assert ("Exchange hashpartitioning" in get_physical_plan(result_df)) == shuffles
    assert_rows_equal(
        result_df,
        [
            Row(block_number=block, hour=block // 36 * 3600)
            for block in range(1000)
            if block % 7
        ],
    )


def test_incremental_refresh_pushes_down_block_filter_and_prunes_columns(
    large_cluster, sample
):
    large_cluster.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        hourly_volume_by_token(
            BlockRange(Backup(large_cluster, sample), start=319_000_000)
        )
    )
    (scan,) = (line for line in plan.splitlines() if "swaps.parquet" in line)
    assert "GreaterThanOrEqual(block_number,319000000)" in scan
    assert "transaction_hash" not in scan and "sqrt_ratio_after" not in scan


def test_bucketed_swaps_join_pools_without_shuffle_and_hot_pools_are_isolated(
    large_cluster, sample, tmp_path
):
    tables = Backup(large_cluster, sample)
    PoolWarehouse.write(tables, f"{tmp_path}/written", ["swaps"], buckets=16)
    warehouse = PoolWarehouse(
        large_cluster, (tmp_path / "written").rename(tmp_path / "elsewhere")
    )
    assert "Exchange" not in get_physical_plan(
        latest_swaps(warehouse.ordinary)
    ) and "Exchange" in get_physical_plan(latest_swaps(tables))
    assert_rows_equal(warehouse.by_pool(latest_swaps), latest_swaps(tables))

    hottest_pool = (
        tables["swaps"]
        .groupBy("pool_key_hash")
        .count()
        .orderBy(desc("count"))
        .first()
        .pool_key_hash
    )
    assert hottest_pool in {
        row.pool_key_hash for row in warehouse.busy["pool_keys"].collect()
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
