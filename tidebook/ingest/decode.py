"""Decoding the payload of valid logs into typed columns, with built-in expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidebook.functions.binary import SQRT_RATIO_HEX_LENGTH, BinarySlice, sql_let
from tidebook.functions.digits import hex_to_digits_sql, hex_to_digits
from tidebook.ingest.abi import BYTE_STRING_TYPES, WORD_BYTES, AbiType
from tidebook.ingest.logs import EVENT_ID_SQL
from tidebook.ingest.offsets import (
    element_heads_sql,
    read_size_sql,
    tail_position_sql,
    word_at,
)
from tidebook.ingest.routes import (
    FieldType,
    Route,
    case_by_route,
    resolve_field_type,
    get_routes,
)

# The fact tables that file an order's single value under one of two columns: the field, and the columns' stem.
_SELL_SIDE_COLUMNS = {
    "twamm_order_updates": ("sale_rate_delta", "sale_rate_delta"),
    "twamm_proceeds_withdrawals": ("proceeds", "amount"),
}


def decode_field_sql(route: Route, name: str) -> str:
    """SQL for one field of a log. Integers that are wider than an amount are left as bare hex."""
    field_type = route.fields[name]
    field = route.locate(name)
    if field_type.shape:
        return sql_let(
            "base",
            f"{route.data_start}L",
            _decode_member_sql(field_type.shape, f"{field.offset}L"),
        )
    return _decode_elementary_sql(field_type, field)


def _decode_member_sql(shape: AbiType, head: str) -> str:
    return (
        sql_let("tail", tail_position_sql(head), _decode_nested_sql(shape, "tail"))
        if shape.is_dynamic
        else _decode_nested_sql(shape, head)
    )


def _decode_nested_sql(shape: AbiType, start: str) -> str:
    """SQL for the value at ``start`` of a valid payload. What is not UTF-8 in a string becomes U+FFFD."""
    if shape.abi_type in BYTE_STRING_TYPES:
        raw = f"substring(payload, int({start}) + {WORD_BYTES + 1}, int({read_size_sql(start)}))"
        return (
            f"make_valid_utf8(string({raw}))"
            if shape.abi_type == "string"
            else f"concat('0x', lower(hex({raw})))"
        )
    if element := shape.element:
        elements = f"transform({element_heads_sql(element)}, head -> {_decode_member_sql(element, 'head')})"
        return sql_let("base", f"{start} + {WORD_BYTES}", elements)
    if shape.members:
        members = ", ".join(
            _decode_member_sql(member, f"base + {offset}")
            for offset, member in shape.placed_members()
        )
        return sql_let(
            "base", start, f"{'array' if shape.is_array else 'struct'}({members})"
        )
    field_type = resolve_field_type(shape.abi_type)
    value = _decode_elementary_sql(field_type, field_type.within(word_at(start)))
    return (
        hex_to_digits_sql(value, 2 * field_type.size, field_type.signed)
        if field_type.reads_as == "digits"
        else value
    )


def _decode_elementary_sql(field_type: FieldType, field: BinarySlice) -> str:
    match field_type.reads_as:
        case "identifier":
            return field.identifier()
        case "boolean":
            return field.is_nonzero()
        case "int" | "bigint":
            return f"CAST({field.integer(field_type.signed)} AS {field_type.reads_as})"
        case "fee":
            return field.fee()
        case "amount":
            return field.amount(field_type.signed)
        case "time":
            return f"timestamp_seconds({field.last(4).integer(signed=False)})"
        case "digits":
            return field.bare_hex()
        case "sqrt_ratio":
            return field.sqrt_ratio_hex()


def decode(logs: DataFrame, routes: Sequence[str | Route]) -> DataFrame:
    """Replace the payload of valid logs by ``event_id`` and a column for every field of ``routes``.

    Fields that a row's own route does not have are null.
    """
    fields: dict[str, dict[str, str]] = {}
    wide: dict[str, tuple[int, bool]] = {}
    for route in get_routes(routes):
        for name, field_type in route.fields.items():
            fields.setdefault(name, {})[route.name] = decode_field_sql(route, name)
            if field_type.reads_as == "digits":
                wide[name] = 2 * field_type.size, field_type.signed
            elif field_type.reads_as == "sqrt_ratio":
                wide[name] = SQRT_RATIO_HEX_LENGTH, False

    def value(choices: dict[str, str]) -> str:
        same_everywhere = (
            len(choices) == len(routes) and len(set(choices.values())) == 1
        )
        return (
            next(iter(choices.values())) if same_everywhere else case_by_route(choices)
        )

    kept = [
        name
        for name in logs.columns
        if name not in {"payload", "data", "reason", *fields}
    ]
    events = logs.selectExpr(
        f"{EVENT_ID_SQL} AS event_id",
        *kept,
        *(f"{value(choices)} AS {name}" for name, choices in fields.items()),
    )
    for name, (hex_length, signed) in wide.items():
        events = hex_to_digits(events, name, hex_length, signed)
    return events


def project_to_sell_side(value: str, stem: str) -> list[str]:
    """Projections that put an order's value on the side of the token that it sells, and zero on the other.

    Proceeds are filed in the same way, although they are paid in the other token.
    """
    return [
        f"IF(sell_token > buy_token, 0, {value}) AS {stem}0",
        f"IF(sell_token > buy_token, {value}, 0) AS {stem}1",
    ]


def decode_fact_rows(logs: DataFrame, table: str) -> DataFrame:
    """The accepted logs of one route with the columns of its fact table, beside those that they have."""
    events = decode(logs, [table])
    return (
        events.selectExpr("*", *project_to_sell_side(*_SELL_SIDE_COLUMNS[table]))
        if table in _SELL_SIDE_COLUMNS
        else events
    )
