"""Write a stream to a store, with one transaction per micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame

from tidebook.plans.compaction import compact
from tidebook.sources.store import Store, Transaction

BatchHandler = Callable[[Transaction, DataFrame, int], None]


def get_checkpoint_path(store: Store, stream_name: str) -> str:
    """Return the checkpoint path, also used as the query name. It is inside the store to keep the two in sync."""
    return f"{store.root}/checkpoints/{stream_name}"


def run(
    stream: DataFrame,
    store: Store,
    process_batch: BatchHandler,
    stream_name: str,
    interval: timedelta | None = None,
    *,
    transaction: Callable[[], AbstractContextManager[Transaction]] | None = None,
    after_commit: Callable[[], None] = lambda: None,
    when_idle: Callable[[], None] = lambda: None,
    is_stateful: bool = False,
    paces_itself: bool = False,
) -> None:
    """Apply ``process_batch`` to each micro-batch exactly once.

    Spark replays a batch if it stops between the store's commit and its own. To make writes idempotent,
    the batch ID is committed along with them, and batches that are already committed are skipped.

    Args:
        interval: the trigger interval. If omitted, the run ends after processing the available input.
        transaction: factory for each batch's transaction. Defaults to ``store.transaction``.
        after_commit: called between batches, when the store is free for other transactions.
        when_idle: called about once a second while there is no input; it may raise to end the run.
        is_stateful: whether the stream is an aggregation, so that each batch contains the updated groups.
        paces_itself: whether the source limits its own batch size, so Spark cannot know the end offset up front.
    """
    last_batch_key = f"last_batch/{stream_name}"
    checkpoint_path = get_checkpoint_path(store, stream_name)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.current.properties.get(last_batch_key, -1):
            with (transaction or store.transaction)() as tx:
                process_batch(tx, batch_df, batch_id)
                compact(tx)
                tx.properties[last_batch_key] = batch_id
            after_commit()
        elif is_stateful:
            # The batch is already committed, but it must still be evaluated to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(
        "update" if is_stateful else "append"
    )
    if interval:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    elif not paces_itself:
        writer = writer.trigger(availableNow=True)
    query = (
        writer.queryName(checkpoint_path)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
    try:
        if paces_itself and not interval:
            query.processAllAvailable()
            return
        while not query.awaitTermination(1):
            if not query.status["isDataAvailable"]:
                when_idle()
    finally:
        query.stop()
