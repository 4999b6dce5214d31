"""Indexing of additional contract events, committed in the same transaction as their blocks."""

from __future__ import annotations

from collections.abc import Sequence

from tidebook.config import IndexerConfig
from tidebook.plans import journal
from tidebook.plans.declared_events import (
    Subscription,
    append_events,
    clear_events,
    delete_events,
)
from tidebook.plans.ingestion import MIN_SEQ, ChainChange
from tidebook.sources.store import Transaction
from tidebook.streaming.views import MaterializedView


class DeclaredEvents(MaterializedView):
    """Maintains one table per subscription, with its events from canonical blocks, starting at message ``from_seq``.

    Each batch decodes only its own messages, and deletes orphaned events without rewriting files. When the
    subscriptions change, their tables are backfilled from the journal, so the stream need not be redelivered.
    The backfill fails if the journal no longer has all the required logs. Unsubscribed tables are left unchanged.
    """

    SUBSCRIBED = "declared_events/subscribed"

    def __init__(
        self,
        subscriptions: Sequence[Subscription],
        config: IndexerConfig,
        from_seq: int | None = None,
    ) -> None:
        if not config.journals_all_logs:
            raise ValueError(
                "declared events are read from the journal, which must therefore keep all logs"
            )
        self.subscriptions = sorted(
            subscriptions, key=lambda subscription: subscription.table
        )
        self.contracts = config.contracts
        self.from_seq = MIN_SEQ if from_seq is None else from_seq
        self._definition = [
            self.from_seq,
            *(subscription.definition for subscription in self.subscriptions),
        ]

    def rebuild(self, tx: Transaction) -> None:
        clear_events(tx, self.subscriptions)
        messages = journal.read_full_messages_from(tx, self.from_seq)
        if tx.may_hold(journal.JOURNAL_TABLE, self.from_seq):
            append_events(tx, messages, self.subscriptions, self.contracts)
        tx.properties[self.SUBSCRIBED] = self._definition

    def repair(self, tx: Transaction) -> None:
        if self._has_changed(tx):
            self.rebuild(tx)

    def update(self, tx: Transaction, change: ChainChange) -> None:
        if self._has_changed(tx):
            self.rebuild(tx)
            return
        delete_events(tx, self.subscriptions, change.cut)
        if change.head_time is not None and change.last_seq >= self.from_seq:
            messages = journal.read_full_messages_from(
                tx, max(change.first_seq, self.from_seq)
            )
            append_events(
                tx,
                messages,
                self.subscriptions,
                self.contracts,
                change.cut,
                change.high_block,
            )

    def _has_changed(self, tx: Transaction) -> bool:
        return tx.properties.get(self.SUBSCRIBED) != self._definition
