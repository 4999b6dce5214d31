"""Index any contract event into a dedicated table using only its ABI declaration."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tidebook.config import DEFAULT_CONTRACTS, Contracts
from tidebook.functions.times import to_utc_date
from tidebook.ingest.abi import Event, Field, to_snake_case
from tidebook.ingest.decode import decode
from tidebook.ingest.logs import (
    validate_flattened_logs,
    mask_logs_by_route_sql,
    flatten_logs_by_route_sql,
)
from tidebook.ingest.messages import IS_DELIVERY
from tidebook.ingest.reorgs import compute_liveness
from tidebook.ingest.routes import ROUTES, Route, resolve_field_type
from tidebook.operators.joins import union_all
from tidebook.plans.ingestion import stage_logs_by_destination
from tidebook.session import concurrently
from tidebook.sources.schemas import (
    EVENT_KEY_COLUMNS,
    TABLES,
    TableSpec,
    event_table_spec,
)
from tidebook.sources.store import Transaction
from tidebook.sources.tables import Tables

QUARANTINE_TABLE = "declared_event_quarantine"
TOKEN_TRANSFER_SIGNATURE = (
    "Transfer(address indexed from, address indexed to, uint256 value)"
)

_RESERVED_COLUMNS = {*EVENT_KEY_COLUMNS, "block_date", "write_id"}
# This quarantine table only holds rows from live blocks, so it is truncated by block number like the event tables.
_QUARANTINE_SPEC = replace(TABLES["quarantine"], grows_by="block_number")


@dataclass(frozen=True)
class Subscription:
    """An event to index into ``table``, from ``emitters`` or, by default, from any non-exchange address."""

    table: str
    event: Event
    emitters: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.table in TABLES or not re.fullmatch("[a-z][a-z0-9_]*", self.table):
            raise ValueError(f"{self.table!r} is taken, or is not a name for a table")
        if not all(
            re.fullmatch("0x[0-9a-fA-F]{40}", emitter)
            for emitter in self.emitters or ()
        ):
            raise ValueError(f"the emitters of {self.table} must be addresses")

    @property
    def columns(self) -> dict[Field, str]:
        """The snake_case column name of each field. Missing, duplicate or reserved names get a field path suffix."""
        names = {field: to_snake_case(field.name) for field in self.event.fields}
        name_counts = Counter([*names.values(), *_RESERVED_COLUMNS, ""])
        return names | {
            field: _flatten_field_name(name or "field", field)
            for field, name in names.items()
            if name_counts[name] > 1
        }

    @property
    def spec(self) -> TableSpec:
        field_types = {
            name: resolve_field_type(field.abi_type, field.shape)
            for field, name in self.columns.items()
        }
        return event_table_spec(
            {name: field_type.column_type for name, field_type in field_types.items()}
        )

    @property
    def route(self) -> Route:
        """The event's route, with fields named by path to avoid collisions with log columns."""
        return Route.of_event(
            self.table,
            "",
            self.event,
            lambda field: (_flatten_field_name("field", field), None),
        )

    @property
    def definition(self) -> list:
        """The settings that determine the table's contents, in a serializable form that the store can persist."""
        emitters = (
            None
            if self.emitters is None
            else sorted({emitter.lower() for emitter in self.emitters})
        )
        indexed_flags = [field.is_indexed for field in self.event.fields]
        return [
            self.table,
            self.event.signature,
            indexed_flags,
            self.spec.ddl,
            emitters,
        ]


def get_default_subscriptions(
    contracts: Contracts = DEFAULT_CONTRACTS,
) -> list[Subscription]:
    """Return subscriptions for all declared exchange events and for standard token transfers from other contracts."""
    emitters_by_event = defaultdict(list)
    for route in ROUTES.values():
        if route.event:
            emitters_by_event[route.event].append(getattr(contracts, route.contract))
    exchange_subscriptions = (
        Subscription(f"{to_snake_case(event.name)}_events", event, emitters)
        for event, emitters in emitters_by_event.items()
    )
    return [
        *exchange_subscriptions,
        Subscription("token_transfer_events", Event.parse(TOKEN_TRANSFER_SIGNATURE)),
    ]


def index_events(
    tx: Transaction,
    messages: DataFrame,
    subscriptions: Sequence[Subscription],
    contracts: Contracts = DEFAULT_CONTRACTS,
) -> None:
    """Overwrite each subscription's table with its events from the live deliveries in ``messages``.

    Logs are matched by emitter and first topic. Logs that do not fit the event's ABI layout or have no event key are
    written to ``declared_event_quarantine``. Logs are scanned once and partitioned by destination table, so each
    decoder reads only its own partition.
    """
    clear_events(tx, subscriptions)
    append_events(tx, messages, subscriptions, contracts)


def clear_events(tx: Transaction, subscriptions: Sequence[Subscription]) -> None:
    """Create or truncate each subscription's table and the quarantine table."""
    specs = {QUARANTINE_TABLE: _QUARANTINE_SPEC} | {
        subscription.table: subscription.spec for subscription in subscriptions
    }
    if len(specs) <= max(len(subscriptions), 1):
        raise ValueError(
            "there must be a subscription, and each needs a table of its own"
        )
    for table, spec in specs.items():
        tx.create(table, spec)
        tx.drop_parts(table, tx.parts[table])


def delete_events(
    tx: Transaction, subscriptions: Sequence[Subscription], start_block: int
) -> None:
    """Delete events and quarantined logs from ``start_block`` onward."""
    for table in (
        QUARANTINE_TABLE,
        *(subscription.table for subscription in subscriptions),
    ):
        tx.truncate(table, start_block)


def append_events(
    tx: Transaction,
    messages: DataFrame,
    subscriptions: Sequence[Subscription],
    contracts: Contracts,
    min_block: int | None = None,
    max_block: int | None = None,
) -> None:
    """Append the events in ``messages``, matched and validated as described in :func:`index_events`.

    The messages' block numbers must be between ``min_block`` and ``max_block``.
    """
    match_sql = _subscription_match_sql(subscriptions, contracts)
    orphaned_seqs = compute_liveness(messages).where("NOT live").select("seq")
    deliveries = mask_logs_by_route_sql(
        messages.where(IS_DELIVERY), match_sql
    ).dropDuplicates(["seq"])
    logs = flatten_logs_by_route_sql(
        deliveries.join(orphaned_seqs, "seq", "left_anti"), match_sql
    )
    validated_logs = validate_flattened_logs(
        logs, [subscription.route for subscription in subscriptions]
    ).withColumns(
        {
            "block_date": to_utc_date("block_time"),
            "data": expr("IF(reason IS NULL, NULL, data)"),
            "destination": expr(f"IF(reason IS NULL, route, '{QUARANTINE_TABLE}')"),
        }
    )
    subscriptions_by_table = {
        subscription.table: subscription for subscription in subscriptions
    }
    staged_by_table = stage_logs_by_destination(
        tx, validated_logs, [*subscriptions_by_table, QUARANTINE_TABLE]
    )

    def write_table(table: str) -> None:
        df = staged_by_table[table].logs
        if subscription := subscriptions_by_table.get(table):
            field_columns = (
                col(_flatten_field_name("field", field)).alias(name)
                for field, name in subscription.columns.items()
            )
            df = decode(df, [subscription.route]).select(
                *EVENT_KEY_COLUMNS, "block_date", *field_columns
            )
        tx.append(table, df, min_block, max_block)

    concurrently(tx.spark, *(partial(write_table, table) for table in staged_by_table))


def unpivot_event_fields(
    tables: Tables, subscriptions: Sequence[Subscription]
) -> DataFrame:
    """Unpivot and union the subscription tables into one row per event and field, with values cast to strings."""

    def unpivot_table(subscription: Subscription) -> DataFrame:
        field_structs = (
            struct(
                lit(".".join(map(str, field.path))).alias("path"),
                lit(field.abi_type).alias("field_type"),
                col(column).cast("string").alias("value"),
            )
            for field, column in subscription.columns.items()
        )
        event_name = lit(subscription.event.name).alias("event_name")
        return tables[subscription.table].select(
            "event_id", "emitter", event_name, inline(array(*field_structs))
        )

    return union_all(
        *(
            unpivot_table(subscription)
            for subscription in subscriptions
            if subscription.columns
        )
    )


def _subscription_match_sql(
    subscriptions: Sequence[Subscription], contracts: Contracts
) -> str:
    """Build SQL that maps the ``log`` struct to its table. Explicit emitters take precedence over wildcards."""
    tables_by_key: dict[str, str] = {}
    for subscription in subscriptions:
        for emitter in (
            ["*"] if subscription.emitters is None else subscription.emitters
        ):
            if (
                tables_by_key.setdefault(
                    f"{emitter.lower()}/{subscription.event.topic}", subscription.table
                )
                != subscription.table
            ):
                raise ValueError(
                    f"the logs of {subscription.table} would also belong to another table"
                )
    map_entries = ", ".join(
        f"'{key}', '{table}'" for key, table in tables_by_key.items()
    )
    is_external = f"lower(log.address) NOT IN {astuple(contracts)}"
    emitter_match, wildcard_match = (
        f"try_element_at(map({map_entries}), lower(concat({emitter}, '/', get(log.topics, 0))))"
        for emitter in ("log.address", f"IF({is_external}, '*', NULL)")
    )
    return f"coalesce({emitter_match}, {wildcard_match})"


def _flatten_field_name(prefix: str, field: Field) -> str:
    return "_".join([prefix, *map(str, field.path)])
