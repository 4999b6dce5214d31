"""Process a stream of swaps that may arrive before their blocks and pools are stored."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidebook.operators.joins import lookup_join, union_all
from tidebook.session import concurrently
from tidebook.sources.schemas import TABLES
from tidebook.sources.store import Store, Transaction
from tidebook.sources.tables import Tables, reopen_tables
from tidebook.streaming import runner


def process_swap_stream(
    swaps: DataFrame,
    chain: Tables,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Transaction, Tables], None],
    interval: timedelta | None,
    needs: Sequence[str] = ("blocks",),
) -> None:
    """Call ``process_batch`` with each batch of ``swaps`` and the reloaded ``chain`` tables listed in ``needs``.

    The handler joins the swaps to these lookup tables. A swap with no match in one of them is buffered
    in the store and retried with every later batch and on every startup, until it matches.
    """
    pending_table = f"swaps_waiting_for_{stream_name}"

    def process_with_pending(tx: Transaction, *new_swaps: DataFrame) -> None:
        current_tables = reopen_tables(chain)
        batch_swaps = union_all(tx[pending_table], *new_swaps)
        unmatched = batch_swaps
        for table in needs:
            join_keys = TABLES[table].key
            unmatched = lookup_join(
                unmatched,
                current_tables[table].select(*join_keys, lit(True).alias(table)),
                join_keys,
                "left",
            )
        unmatched = unmatched.where(" OR ".join(f"{table} IS NULL" for table in needs))
        tables = {
            "swaps": batch_swaps,
            **{table: current_tables[table] for table in needs},
        }
        concurrently(
            tx.spark,
            lambda: process_batch(tx, tables),
            lambda: tx.replace(pending_table, unmatched),
        )

    if pending_table in store and not store[pending_table].isEmpty():
        with store.transaction() as tx:
            process_with_pending(tx)
    runner.run(
        swaps,
        store,
        lambda tx, batch_df, _: process_with_pending(tx, batch_df),
        stream_name,
        interval,
    )
