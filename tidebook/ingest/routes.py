"""The sixteen kinds of log that are indexed: who emits them, their topic, and their byte layout.

Thirteen are declared events, whose topic and layout follow from the declaration. Three are packed by hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Literal

from tidebook.functions.binary import BinarySlice
from tidebook.ingest.abi import (
    BYTE_STRING_TYPES,
    TYPE_SIZES,
    WORD_BYTES,
    Event,
    Field,
    AbiType,
    to_snake_case,
)
from tidebook.sources import schemas

# What a field can be decoded to, and the type of its column then.
_COLUMN_TYPES = {
    "identifier": schemas.HEX_TYPE,
    "boolean": "boolean",
    "int": "int",
    "bigint": "bigint",
    "fee": schemas.FEE_TYPE,
    "amount": schemas.AMOUNT_TYPE,
    "time": "timestamp",
    "digits": schemas.DECIMAL_STRING_TYPE,
    "sqrt_ratio": schemas.DECIMAL_STRING_TYPE,
}


@dataclass(frozen=True)
class FieldType:
    """A field's size in bytes and what it is decoded to. Only a string of bytes ``leads`` its word.

    A dynamic field has a ``shape``, and its size is that of its offset.
    """

    size: int
    reads_as: str
    signed: bool = False
    leads: bool = False
    shape: AbiType | None = None

    @property
    def column_type(self) -> str:
        return _nested_type(self.shape) if self.shape else _COLUMN_TYPES[self.reads_as]

    def within(self, slot: BinarySlice) -> BinarySlice:
        return (slot.first if self.leads else slot.last)(self.size)


def _nested_type(shape: AbiType) -> str:
    """A member of a tuple whose name is missing or repeated is told apart by its position."""
    if shape.is_array:
        return f"array<{_nested_type(shape.element or shape.members[0])}>"
    if not shape.members:
        return (
            "string"
            if shape.abi_type in BYTE_STRING_TYPES
            else resolve_field_type(shape.abi_type).column_type
        )
    given = [to_snake_case(member.name) for member in shape.members]
    names = (
        name if name and given.count(name) == 1 else f"{name or 'field'}_{at}"
        for at, name in enumerate(given)
    )
    return f"struct<{', '.join(f'`{name}`: {_nested_type(each)}' for name, each in zip(names, shape.members))}>"


def resolve_field_type(abi_type: str, shape: AbiType | None = None) -> FieldType:
    """How to decode an elementary type into the narrowest column that holds all its values, or a dynamic ``shape``."""
    if shape:
        return FieldType(WORD_BYTES, "nested", shape=shape)
    size = TYPE_SIZES[abi_type]
    signed = abi_type.startswith("int")
    if abi_type == "bool":
        return FieldType(size, "boolean")
    if "int" not in abi_type:
        return FieldType(size, "identifier", leads=abi_type != "address")
    value_bits = {"int": 31, "bigint": 63, "fee": 64, "amount": 126, "digits": 256}
    return FieldType(
        size,
        next(kind for kind, bits in value_bits.items() if 8 * size - signed <= bits),
        signed,
    )


@dataclass(frozen=True)
class Route:
    """One kind of log, named after the fact table that it fills.

    Attributes:
        contract: the attribute of ``Contracts`` that holds the emitter's address.
        fields: in the order of the log's *payload*, which is its further topics and then its data.
        event: its declaration, by which each field has a 32-byte word of its own. A log without one
            has no topics and is *packed*: its fields follow one another.
        finds_pool_by: how the log names a pool that has to be known already.
    """

    name: str
    contract: str
    fields: dict[str, FieldType]
    event: Event | None = None
    finds_pool_by: Literal["pool_id", "order_key"] | None = None

    @classmethod
    def of_event(
        cls,
        name: str,
        contract: str,
        event: Event,
        column_of: Callable[[Field], tuple[str, str | None]],
    ) -> Route:
        """``column_of`` gives a field's name and, unless that is to follow from its type, what it reads as."""
        fields = {}
        for field in sorted(event.fields, key=lambda field: not field.is_indexed):
            (column, reads_as), field_type = column_of(field), resolve_field_type(
                field.abi_type, field.shape
            )
            fields[column] = replace(
                field_type, reads_as=reads_as or field_type.reads_as
            )
        return cls(name, contract, fields, event)

    @property
    def topic(self) -> str | None:
        return self.event and self.event.topic

    @property
    def indexed_fields(self) -> int:
        return sum(field.is_indexed for field in self.event.fields) if self.event else 0

    @property
    def is_dynamic(self) -> bool:
        return any(field_type.shape for field_type in self.fields.values())

    @property
    def data_start(self) -> int:
        """Where the data begin in the payload."""
        return WORD_BYTES * self.indexed_fields

    @property
    def data_size(self) -> int:
        return (
            sum(self._slot(field_type) for field_type in self.fields.values())
            - self.data_start
        )

    def _slot(self, field_type: FieldType) -> int:
        return WORD_BYTES if self.event else field_type.size

    def locate(self, field: str) -> BinarySlice:
        """Where a field lies in the ``payload`` column."""
        start = 0
        for name, field_type in self.fields.items():
            slot = BinarySlice("payload", start, self._slot(field_type))
            if name == field:
                return field_type.within(slot)
            start += slot.size
        raise KeyError(f"{self.name} has no field {field}")


# What the exchange's fields mean beyond their types, by name or by type.
_SEMANTIC_TYPES = {
    "sqrt_ratio": "sqrt_ratio",
    "sqrt_ratio_after": "sqrt_ratio",
    "start_time": "time",
    "end_time": "time",
    "token_id": "identifier",
    "int128": "amount",
    "uint128": "amount",
}


def _build_event_route(name: str, contract: str, declaration: str) -> Route:
    def column_of(field: Field) -> tuple[str, str | None]:
        return field.name, _SEMANTIC_TYPES.get(
            field.name, _SEMANTIC_TYPES.get(field.abi_type)
        )

    route = Route.of_event(name, contract, Event.parse(declaration), column_of)
    finds_pool_by = (
        "pool_id"
        if "pool_id" in route.fields
        else "order_key" if "sell_token" in route.fields else None
    )
    return replace(route, finds_pool_by=finds_pool_by)


def _build_packed_route(name: str, contract: str, fields: str) -> Route:
    return replace(_build_event_route(name, contract, f"Packed({fields})"), event=None)


# The events of the exchange's contracts, with their fields named as the columns of the fact tables.
_BOUNDS_ABI = "(int32 lower_bound, int32 upper_bound)"
_ORDER_KEY_ABI = "(address sell_token, address buy_token, uint64 fee, uint256 start_time, uint256 end_time)"
_DROP_KEY_ABI = "(address owner, address token, bytes32 root)"
_TRANSFER_ABI = "Transfer(address indexed from_address, address indexed to_address, uint256 indexed token_id)"

_ROUTES = (
    _build_packed_route(
        "swaps",
        "core",
        "address locker, bytes32 pool_id, int128 delta0, int128 delta1, uint128 liquidity_after,"
        " uint96 sqrt_ratio_after, int32 tick_after",
    ),
    _build_event_route(
        "pool_initializations",
        "core",
        "PoolInitialized(bytes32 pool_id, (address token0, address token1, bytes32 config), int32 tick,"
        " uint96 sqrt_ratio)",
    ),
    _build_event_route(
        "position_updates",
        "core",
        f"PositionUpdated(address locker, bytes32 pool_id, (bytes32 salt, {_BOUNDS_ABI}, int128 liquidity_delta),"
        " int128 delta0, int128 delta1)",
    ),
    _build_event_route(
        "position_fees_collected",
        "core",
        f"PositionFeesCollected(bytes32 pool_id, (bytes32 salt, address owner, {_BOUNDS_ABI}), uint128 delta0,"
        " uint128 delta1)",
    ),
    _build_event_route(
        "protocol_fees_withdrawn",
        "core",
        "ProtocolFeesWithdrawn(address recipient, address token, uint256 amount)",
    ),
    _build_event_route(
        "fees_accumulated",
        "core",
        "FeesAccumulated(bytes32 pool_id, uint128 amount0, uint128 amount1)",
    ),
    _build_event_route(
        "extension_registrations", "core", "ExtensionRegistered(address extension)"
    ),
    _build_event_route("position_transfers", "positions", _TRANSFER_ABI),
    _build_event_route("order_transfers", "orders", _TRANSFER_ABI),
    _build_packed_route(
        "oracle_snapshots",
        "oracle",
        "address token, int64 snapshot_tick_cumulative, uint160 snapshot_seconds_per_liquidity_cumulative,"
        " uint32 snapshot_block_timestamp",
    ),
    _build_packed_route(
        "twamm_virtual_order_executions",
        "twamm",
        "bytes32 pool_id, uint112 token0_sale_rate, uint112 token1_sale_rate",
    ),
    _build_event_route(
        "twamm_order_updates",
        "twamm",
        f"OrderUpdated(address owner, bytes32 salt, {_ORDER_KEY_ABI}, int112 sale_rate_delta)",
    ),
    _build_event_route(
        "twamm_proceeds_withdrawals",
        "twamm",
        f"OrderProceedsWithdrawn(address owner, bytes32 salt, {_ORDER_KEY_ABI}, uint128 proceeds)",
    ),
    _build_event_route(
        "incentives_funded",
        "incentives",
        f"Funded({_DROP_KEY_ABI}, uint128 amount_next)",
    ),
    _build_event_route(
        "incentives_refunded",
        "incentives",
        f"Refunded({_DROP_KEY_ABI}, uint128 refund_amount)",
    ),
    _build_event_route(
        "token_wrapper_deployed",
        "wrappers",
        "TokenWrapperDeployed(address underlying_token, uint256 unlock_time, address token_wrapper)",
    ),
)

ROUTES = {route.name: route for route in _ROUTES}
ORDER_ROUTES = ("twamm_order_updates", "twamm_proceeds_withdrawals")


def get_routes(names: Iterable[str | Route] | None) -> list[Route]:
    """The named routes, or all sixteen for ``None``. A route that is none of these stands for itself."""
    return [
        name if isinstance(name, Route) else ROUTES[name]
        for name in (ROUTES if names is None else names)
    ]


def case_by_route(choices: dict[str, str]) -> str:
    """SQL that picks among SQL expressions by the ``route`` column; null for routes without one."""
    branches: dict[str, list[str]] = {}
    for name, sql in choices.items():
        branches.setdefault(sql, []).append(f"'{name}'")
    cases = " ".join(
        f"WHEN route IN ({', '.join(names)}) THEN {sql}"
        for sql, names in branches.items()
    )
    return f"CASE {cases} END" if cases else "NULL"
