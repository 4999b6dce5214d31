"""Batch queries over a recorded segment of the message stream, without writing to a store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tidebook.config import DEFAULT_CONTRACTS, Contracts
from tidebook.ingest.decode import decode
from tidebook.ingest.logs import validate_logs, deduplicate_deliveries
from tidebook.ingest.messages import ROLLBACK_FROM_SQL
from tidebook.ingest.pools import find_new_pool_keys_in_logs, resolve_pools
from tidebook.ingest.reorgs import compute_liveness
from tidebook.ingest.routes import get_routes
from tidebook.operators.joins import union_all
from tidebook.session import write_scratch
from tidebook.sources.tables import Tables

_REGISTRATIONS_TABLE = "extension_registrations"


@dataclass
class Backlog:
    """A view over ``stream_messages`` (unordered, may contain duplicates) and the previously stored ``pool_keys``."""

    tables: Tables
    contracts: Contracts = DEFAULT_CONTRACTS

    @property
    def messages(self) -> DataFrame:
        return self.tables["stream_messages"]

    @cached_property
    def orphaned(self) -> DataFrame:
        """The ``seq`` of every orphaned delivery. Usually small enough for Spark to broadcast."""
        return compute_liveness(self.messages).where("NOT live").select("seq")

    def lowest_cut(self) -> int | None:
        """Return the lowest block number that the messages roll back."""
        return self.messages.selectExpr(f"min({ROLLBACK_FROM_SQL})").first()[0]

    def screened_logs(self, routes: Sequence[str] | None = None) -> DataFrame:
        """Return deduplicated logs for ``routes``, live or orphaned, with their pool and any rejection ``reason``."""
        requested_routes = [route.name for route in get_routes(routes)]
        # An initialization declares its own pool, so its lookup cannot fail.
        lookup_routes = [route for route in get_routes(routes) if route.finds_pool_by]
        if all(route.name == "pool_initializations" for route in lookup_routes):
            return self._checked_logs(requested_routes)

        # Extract the logs needed for pool resolution in the same scan of the wide message rows.
        needs_registrations = any(route.contract == "twamm" for route in lookup_routes)
        dependency_routes = [
            "pool_initializations",
            *([_REGISTRATIONS_TABLE] if needs_registrations else []),
        ]
        logs = write_scratch(
            self._checked_logs(
                list(dict.fromkeys(requested_routes + dependency_routes))
            )
        )
        stored_keys = self.tables["pool_keys"]
        keys = union_all(stored_keys, find_new_pool_keys_in_logs(logs, stored_keys))
        registrations = (
            self._live(logs, [_REGISTRATIONS_TABLE]) if needs_registrations else None
        )
        return resolve_pools(
            logs.where(col("route").isin(requested_routes)),
            keys,
            registrations,
            self.contracts,
            routes,
        )

    def events(self, *routes: str) -> DataFrame:
        """Return decoded events for ``routes``, including orphaned events."""
        return decode(self.screened_logs(routes).where("reason IS NULL"), routes)

    def live_events(self, *routes: str) -> DataFrame:
        """Return decoded events for ``routes`` that are on the canonical chain."""
        return self._live(self.screened_logs(routes), routes)

    def _checked_logs(self, routes: Sequence[str]) -> DataFrame:
        return validate_logs(
            deduplicate_deliveries(self.messages, self.contracts, routes),
            self.contracts,
            routes,
        )

    def _live(self, logs: DataFrame, routes: Sequence[str]) -> DataFrame:
        valid_logs = logs.where(col("route").isin(*routes) & isnull("reason"))
        return decode(valid_logs.join(self.orphaned, "seq", "left_anti"), routes)
