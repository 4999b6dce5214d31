"""Flatten deliveries into logs, assign each log a route, and validate its layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidebook.config import Contracts
from tidebook.functions.binary import sql_let
from tidebook.ingest.abi import WORD_BYTES
from tidebook.ingest.messages import IS_DELIVERY
from tidebook.ingest.offsets import value_end_sql
from tidebook.ingest.routes import Route, case_by_route, get_routes

LOG_KEY = ["seq", "log_position"]

# An event id packs the block number into the high bits, followed by two non-negative 16-bit indexes.
MAX_INDEX = 2**15 - 1
EVENT_ID_SQL = f"block_number * {2**32} + transaction_index * {2**16}L + event_index"


def log_route_sql(
    log: str, contracts: Contracts, routes: Sequence[str] | None = None
) -> str:
    """Build SQL that returns the route of the ``log`` struct, or null if no route matches.

    The routes are inlined as a map literal to avoid a join.
    """
    entries = ", ".join(
        f"'{getattr(contracts, route.contract)}{'/' + route.topic if route.topic else ''}', '{route.name}'"
        for route in get_routes(routes)
    )
    routing_key = f"lower(concat({log}.address, IF(size({log}.topics) > 0, concat('/', {log}.topics[0]), '')))"
    return f"try_element_at(map({entries}), {routing_key})"


def routed_log_count_sql(contracts: Contracts) -> str:
    """Build SQL that counts a message's routed logs, including rejected ones. The count is 0 for non-deliveries."""
    routed_logs = f"filter(logs, log -> {log_route_sql('log', contracts)} IS NOT NULL)"
    return f"bigint(IF({IS_DELIVERY}, coalesce(array_size({routed_logs}), 0), 0))"


def mask_unrouted_logs(
    messages: DataFrame, contracts: Contracts, routes: Sequence[str] | None = None
) -> DataFrame:
    """Replace logs outside ``routes`` with nulls, preserving the array positions of the remaining logs."""
    return mask_logs_by_route_sql(messages, log_route_sql("log", contracts, routes))


def mask_logs_by_route_sql(messages: DataFrame, route_sql: str) -> DataFrame:
    """Like :func:`mask_unrouted_logs`, but with a custom ``route_sql`` expression over the ``log`` struct."""
    return messages.withColumn(
        "logs", expr(f"transform(logs, log -> IF({route_sql} IS NULL, NULL, log))")
    )


def deduplicate_deliveries(
    messages: DataFrame, contracts: Contracts, routes: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate deliveries by ``seq``. Logs outside ``routes`` are set to null before the shuffle."""
    return mask_unrouted_logs(
        messages.where(IS_DELIVERY), contracts, routes
    ).dropDuplicates(["seq"])


def flatten_logs(
    messages: DataFrame, contracts: Contracts, routes: Sequence[str] | None = None
) -> DataFrame:
    """Explode deliveries into one row per log, with a ``route`` column that is null for logs outside ``routes``."""
    return flatten_logs_by_route_sql(messages, log_route_sql("log", contracts, routes))


def flatten_logs_by_route_sql(messages: DataFrame, route_sql: str) -> DataFrame:
    """Like :func:`flatten_logs`, but with a custom ``route_sql`` expression over the ``log`` struct."""
    return (
        messages.where(IS_DELIVERY)
        .selectExpr(
            "seq",
            "block_number",
            "block_time",
            "posexplode(logs) AS (log_position, log)",
        )
        .selectExpr(
            *LOG_KEY,
            "block_number",
            "block_time",
            f"{route_sql} AS route",
            "lower(log.address) AS emitter",
            "log.topics",
            "log.data",
            "log.transaction_index",
            "log.log_index AS event_index",
            "lower(log.transaction_hash) AS transaction_hash",
        )
    )


def route_logs(messages: DataFrame, contracts: Contracts) -> DataFrame:
    """Return every delivered log, live or orphaned, with its emitter, first topic and route."""
    logs = flatten_logs(messages, contracts)
    return logs.selectExpr(
        *LOG_KEY, "block_number", "emitter", "lower(get(topics, 0)) AS topic0", "route"
    ).distinct()


def _unhex_sql(text: str, size: int | str) -> str:
    """Build SQL that decodes ``0x``-prefixed hex, returning null unless it is valid hex of exactly ``size`` bytes."""
    has_valid_format = f"octet_length({text}) = 2 + 2 * {size} AND substring({text}, 1, 2) IN ('0x', '0X')"
    return f"IF({has_valid_format}, unhex(substring({text}, 3)), NULL)"


def _payload_sql(routes: list[Route]) -> str:
    """Build SQL that returns a log's binary payload, or null if the log does not match its route's layout."""

    def prepend_topics_sql(route: Route) -> str:
        words = (
            _unhex_sql(f"get(topics, {index + 1})", WORD_BYTES)
            for index in range(route.indexed_fields)
        )
        return f"IF(size(topics) = {route.indexed_fields + 1}, concat({', '.join(words)}, {data}), NULL)"

    def build_payload_sql(route: Route) -> str:
        payload = prepend_topics_sql(route) if route.indexed_fields else data
        if not route.is_dynamic:
            return payload
        end = value_end_sql(route.event.data, f"{route.data_start}L")
        return sql_let(
            "payload", payload, f"IF({end} = length(payload), payload, NULL)"
        )

    sizes = {
        route.name: (
            "octet_length(data) div 2 - 1" if route.is_dynamic else str(route.data_size)
        )
        for route in routes
    }
    data = _unhex_sql("coalesce(data, '0x')", case_by_route(sizes))
    return case_by_route({route.name: build_payload_sql(route) for route in routes})


def _out_of_range_sql(route: Route) -> str:
    """Build a SQL predicate that checks whether any log field is out of range for its column."""
    conditions = []
    for name, field_type in route.fields.items():
        field = route.locate(name)
        if field_type.reads_as == "amount" and field.size == 16:
            conditions.append(field.exceeds_amount(field_type.signed))
        elif field_type.reads_as == "time":
            conditions.append(field.first(field.size - 4).is_nonzero())
    return " OR ".join(conditions) or "FALSE"


def validate_logs(
    messages: DataFrame, contracts: Contracts, routes: Sequence[str] | None = None
) -> DataFrame:
    """Return the logs for ``routes`` with a binary ``payload``, and a rejection ``reason`` if they cannot be decoded.

    The reason is ``malformed`` or ``out_of_range``. This is a narrow transformation, so duplicate
    messages produce duplicate logs.
    """
    return validate_flattened_logs(
        flatten_logs(messages, contracts, routes), get_routes(routes)
    )


def validate_flattened_logs(logs: DataFrame, routes: list[Route]) -> DataFrame:
    """Like :func:`validate_logs`, but for already flattened logs whose ``route`` is in ``routes`` or null."""
    has_event_key = (
        f"transaction_hash IS NOT NULL AND transaction_index BETWEEN 0 AND {MAX_INDEX}"
        f" AND event_index BETWEEN 0 AND {MAX_INDEX}"
    )
    reason = f"""
        CASE
            WHEN (payload IS NOT NULL AND {has_event_key}) IS NOT TRUE THEN 'malformed'
            WHEN {case_by_route({route.name: _out_of_range_sql(route) for route in routes})} THEN 'out_of_range'
        END
    """
    # Bind the payload in a lambda to parse it once; the one-row generator stops predicate pushdown from duplicating
    # the parsing. It also stops codegen from putting every route's checks in one method too large to compile.
    validation_sql = f"inline(transform(array({_payload_sql(routes)}), payload -> struct(payload AS payload, {reason} AS reason)))"
    return logs.where("route IS NOT NULL").selectExpr(
        "* EXCEPT (topics)", validation_sql
    )
