"""Tests for reading messages by sequence number, run logging, and non-blocking background refreshes."""

import threading
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.chain import (
    make_pool_init_log,
    make_data_message,
    make_invalidate_message,
)
from tests.support.nodes import (
    POOL,
    SWAPS_ONLY_CONFIG,
    collect_block_numbers,
    make_swap_log,
)
from tests.support.rows import Row, assert_rows_equal, group, collect_rows, to_arrow
from tidebook.sources.message_log import MessageLog
from tidebook.sources.store import Store
from tidebook.sources.tables import Backup
from tidebook.streaming import runner
from tidebook.streaming.indexer import Indexer
from tidebook.streaming.run_log import get_delivery_timings
from tidebook.streaming.views import AnalyticalTables

RUN_LOG_CONFIG = replace(SWAPS_ONLY_CONFIG, keeps_run_log=True)


def get_run_log_by_step(store: Store) -> dict[str, list[Row]]:
    return group(
        sorted(collect_rows(store["run_log"]), key=lambda entry: entry.number), "step"
    )


def test_single_file_is_split_into_batches_and_restart_reuses_checkpoint(
    spark, store, data_root, tmp_path
):
    file = data_root / "sf0.01" / "stream_messages.parquet"
    batches = []
    log = MessageLog(spark, str(file), file.stat().st_size // 4)
    source_df = Backup(spark, file.parent)["stream_messages"]
    stop_seq = sorted(row.seq for row in source_df.select("seq").collect())[100]

    for until_seq in (stop_seq, stop_seq - 5, None, None):
        stream = log.stream(
            runner.get_checkpoint_path(store, "read"), until_seq=until_seq
        )
        runner.run(
            stream,
            store,
            lambda _, batch, __: batches.append(collect_rows(batch)),
            "read",
            paces_itself=True,
        )
        assert until_seq is None or max(row.seq for row in batches[-1]) == stop_seq
    seq_bounds = [
        agg_fn(row.seq for row in batch) for batch in batches for agg_fn in (min, max)
    ]
    assert 4 <= len(batches) <= 6 and seq_bounds == sorted(seq_bounds)
    assert_rows_equal([row for batch in batches for row in batch], source_df)
    assert [path.name for path in (tmp_path / "store/checkpoints").iterdir()] == [
        "read"
    ]


def test_run_log_records_each_batch_once_after_crash_and_new_files(
    spark, tmp_path, messages, monkeypatch
):
    def crash_after_batch_commit(self, written):
        if "stream_messages" in self:
            raise OSError("the process dies right after the store's commit")

    def run_indexer() -> Store:
        store = Store(spark, tmp_path / "store")
        Indexer(store, RUN_LOG_CONFIG, views=[]).run(MessageLog(spark, str(input_dir)))
        return store

    input_dir = tmp_path / "inbox"
    started_at = time.time()
    messages(
        make_data_message(1, 10, make_pool_init_log(POOL), make_swap_log(1)),
        make_data_message(2, 11, make_swap_log(2)),
    ).write.parquet(str(input_dir))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_tidy", crash_after_batch_commit)
        run_indexer()
    new_messages = [
        Row(seq=4, msg_type="heartbeat", received_at=int(started_at)),
        make_data_message(5, 11, Row(make_swap_log(3), data="0x")),
    ]
    pq.write_table(
        to_arrow("stream_messages", new_messages),
        input_dir / "later.parquet",
        write_statistics=False,
    )
    store = run_indexer()

    entries = get_run_log_by_step(store)
    count_columns = (
        "messages",
        "routed_logs",
        "events_added",
        "logs_rejected",
        "blocks_deleted",
    )
    assert [entry.number for entry in entries["start"]] == [
        1,
        2,
    ] and collect_block_numbers(store) == [10, 11]
    assert [
        list(entry.only(*count_columns).values()) for entry in entries["batch"]
    ] == [[2, 3, 2, 0, 0], [1, 1, 0, 1, 1]]
    last_batch = entries["batch"][-1]
    assert (
        started_at < last_batch.finished_at < time.time()
        and abs(last_batch.lag_ms / 1000 - (last_batch.finished_at - 6600)) < 0.01
    )
    assert (last_batch.first_seq, last_batch.last_seq) == (
        4,
        5,
    ) and 0 < last_batch.duration_ms <= last_batch.trigger_ms < last_batch.queued_ms


def test_failed_refresh_is_logged_and_next_refresh_covers_its_batches(
    store, messages, monkeypatch
):
    divisors = iter([0, 1, 1])
    monkeypatch.setattr(
        "tidebook.streaming.views.refresh_analytical",
        lambda *_, **__: 1 / next(divisors),
    )
    indexer = Indexer(store, RUN_LOG_CONFIG, [AnalyticalTables(RUN_LOG_CONFIG)])
    for message in (
        make_data_message(1, 1000),
        make_data_message(2, 1001),
        make_invalidate_message(3, cursor=1000),
        make_data_message(4, 1002),
    ):
        indexer.apply(messages(message))
        indexer.wait_for_refresh()
    indexer.flush()

    refreshes = [
        (entry.chain_revision, entry.since, bool(entry.error))
        for entry in get_run_log_by_step(store)["analytical"]
    ]
    assert refreshes == [(1, 0, True), (2, 0, False), (4, 600 * 996 - 86_400, False)]
    timings_df = get_delivery_timings(store).select("seq", "batch_id", "refresh_id")
    assert sorted(timings_df.collect()) == [(1, 1, 2), (2, 2, 2), (4, 4, 3)]


def test_batch_commits_while_refresh_saturates_all_cores(
    spark, store, messages, monkeypatch
):
    sc = spark.sparkContext
    refresh_submitted = threading.Event()
    num_tasks = 1500 * sc.defaultParallelism

    def run_slow_refresh(*_, **__) -> None:
        sc.setJobGroup("endless", "a refresh that keeps all cores busy")
        sleep_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
            "reflect('java.lang.Thread', 'sleep', 100L)"
        )
        refresh_submitted.set()
        sleep_df.write.format("noop").mode("append").save()

    monkeypatch.setattr("tidebook.streaming.views.refresh_analytical", run_slow_refresh)
    indexer = Indexer(store, SWAPS_ONLY_CONFIG, [AnalyticalTables(SWAPS_ONLY_CONFIG)])
    tracker = sc.statusTracker()
    indexer.apply(messages(make_data_message(1, 10)))
    while refresh_submitted.wait(60) and not tracker.getJobIdsForGroup("endless"):
        time.sleep(0.1)
    try:
        indexer.apply(messages(make_data_message(2, 11)))
        (stage_id,) = tracker.getJobInfo(*tracker.getJobIdsForGroup("endless")).stageIds
        assert tracker.getStageInfo(stage_id).numCompletedTasks < num_tasks / 2
    finally:
        sc.cancelJobGroup("endless")
        indexer.wait_for_refresh()
    assert collect_block_numbers(store) == [10, 11]
