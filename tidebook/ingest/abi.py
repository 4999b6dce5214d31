"""Parse Ethereum ABI event declarations to derive a log's topic and data layout.

The first topic is the Keccak-256 hash of the event signature. Indexed fields occupy the remaining topics. Every other
field occupies one 32-byte data word, in order, with static tuples and arrays flattened. A *dynamic* (variable-size)
field is not flattened, and its word holds the offset of its value in the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Any

import pyarrow as pa

from tidebook.functions.keccak import hash_batch

WORD_BYTES = 32
BYTE_STRING_TYPES = ("bytes", "string")
# Size in bytes of each static elementary type.
TYPE_SIZES = {"address": 20, "bool": 1}
TYPE_SIZES |= {
    name: size
    for size in range(1, 33)
    for name in (f"bytes{size}", f"int{8 * size}", f"uint{8 * size}")
}

_ARRAY_PATTERN = re.compile(r"(.+)\[([1-9][0-9]*)?\]")
# Matches an elementary parameter, or the part of a tuple parameter after its closing parenthesis.
_PARAMETER_PATTERN = re.compile(
    r"\s*(?P<type>[\w\[\]]+)(?P<indexed>\s+indexed)?(?:\s+(?P<name>\w+))?\s*"
)

Parameter = Mapping[str, Any]


@dataclass(frozen=True)
class AbiType:
    """An ABI parameter type. Tuples and fixed-length arrays set ``members``; variable-length arrays set ``element``."""

    name: str
    abi_type: str
    members: tuple[AbiType, ...] = ()
    element: AbiType | None = None

    @classmethod
    def of(cls, parameter: Parameter) -> AbiType:
        name = parameter.get("name") or ""
        abi_type = _canonical_type(parameter)
        if array_match := _ARRAY_PATTERN.fullmatch(parameter["type"]):
            element = cls.of({**parameter, "type": array_match[1]})
            return (
                cls(name, abi_type, (element,) * int(array_match[2]))
                if array_match[2]
                else cls(name, abi_type, element=element)
            )
        if parameter["type"] == "tuple" and parameter.get("components"):
            return cls(name, abi_type, tuple(map(cls.of, parameter["components"])))
        if abi_type not in (*TYPE_SIZES, *BYTE_STRING_TYPES):
            raise ValueError(f"{abi_type} is not a type that an event can have")
        return cls(name, abi_type)

    @property
    def is_array(self) -> bool:
        return self.abi_type.endswith("]")

    @property
    def is_dynamic(self) -> bool:
        return (
            self.abi_type in BYTE_STRING_TYPES
            or bool(self.element)
            or any(member.is_dynamic for member in self.members)
        )

    @property
    def head_size(self) -> int:
        """The size in bytes of this type's head within an enclosing tuple or array."""
        return (
            WORD_BYTES
            if self.is_dynamic or not self.members
            else sum(member.head_size for member in self.members)
        )

    def placed_members(self) -> Iterator[tuple[int, AbiType]]:
        """Return an iterator of ``(head offset, member)`` pairs."""
        return zip(
            accumulate((member.head_size for member in self.members), initial=0),
            self.members,
        )


@dataclass(frozen=True)
class Field:
    """An event field: either an elementary value or a dynamic value whose type is given by ``shape``.

    ``path`` holds the field's index in each enclosing tuple or array, outermost first.
    """

    path: tuple[int, ...]
    name: str
    abi_type: str
    is_indexed: bool
    shape: AbiType | None = None


@dataclass(frozen=True)
class Event:
    name: str
    signature: str
    fields: tuple[Field, ...]

    @classmethod
    def from_abi(cls, entry: Parameter) -> Event:
        """Build an event from an entry in a contract's JSON ABI."""
        if entry.get("anonymous"):
            raise ValueError(
                f"{entry['name']} is anonymous, so no topic tells its logs apart"
            )
        inputs_tuple = {"type": "tuple", "components": entry["inputs"]}
        fields = (
            field
            for position, parameter in enumerate(entry["inputs"])
            for field in _flatten_fields(
                AbiType.of(parameter), (position,), bool(parameter.get("indexed"))
            )
        )
        event = cls(
            entry["name"], entry["name"] + _canonical_type(inputs_tuple), tuple(fields)
        )
        if sum(field.is_indexed for field in event.fields) > 3:
            raise ValueError(
                f"{event.name} has more indexed fields than a log has room for"
            )
        return event

    @classmethod
    def parse(cls, declaration: str) -> Event:
        """Parse a declaration such as ``Moved(address indexed owner, (int32 x, int32 y) to)``. Names are optional."""
        if not (
            event_match := re.fullmatch(
                r"\s*(?:event\s+)?(\w+)\s*\((.*)\)\s*;?\s*", declaration, re.DOTALL
            )
        ):
            raise ValueError(f"not an event declaration: {declaration!r}")
        return cls.from_abi(
            {"name": event_match[1], "inputs": _parse_parameters(event_match[2])}
        )

    @cached_property
    def topic(self) -> str:
        return "0x" + hash_batch(pa.array([self.signature.encode()]))[0].as_py().hex()

    @property
    def data(self) -> AbiType:
        """The tuple type of the non-indexed fields."""
        members = (
            field.shape or AbiType(field.name, field.abi_type)
            for field in self.fields
            if not field.is_indexed
        )
        return AbiType(self.name, "tuple", tuple(members))


def to_snake_case(name: str) -> str:
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name).strip("_").lower()


def _parse_parameters(text: str) -> list[Parameter]:
    """Parse a comma-separated parameter list into JSON ABI format."""
    parameters, pending = [], ""
    for fragment in text.split(",") if text.strip() else []:
        pending += fragment
        if pending.count("(") > pending.count(")"):
            pending += ","
            continue
        tuple_match = re.fullmatch(r"\s*(?:tuple)?\((.*)\)([^()]*)", pending, re.DOTALL)
        if not (
            parameter_match := _PARAMETER_PATTERN.fullmatch(
                f"tuple{tuple_match[2]}" if tuple_match else pending
            )
        ):
            raise ValueError(f"not a parameter: {pending!r}")
        parameters.append(
            parameter_match.groupdict()
            | ({"components": _parse_parameters(tuple_match[1])} if tuple_match else {})
        )
        pending = ""
    if pending:
        raise ValueError(f"a bracket is not closed in {text!r}")
    return parameters


def _canonical_type(parameter: Parameter) -> str:
    abi_type = re.sub(r"^(u?int)\b", r"\g<1>256", parameter["type"])
    return abi_type.replace(
        "tuple", f"({','.join(map(_canonical_type, parameter.get('components', ())))})"
    )


def _flatten_fields(
    value_type: AbiType, path: tuple[int, ...], is_indexed: bool = False
) -> Iterator[Field]:
    if value_type.abi_type in TYPE_SIZES:
        yield Field(path, value_type.name, value_type.abi_type, is_indexed)
    elif is_indexed:
        # Logs store only the hash of an indexed bytes, string, array or tuple value.
        yield Field(
            path, value_type.name and f"{value_type.name}_hash", "bytes32", is_indexed
        )
    elif value_type.is_dynamic:
        yield Field(path, value_type.name, value_type.abi_type, is_indexed, value_type)
    else:
        for position, member in enumerate(value_type.members):
            yield from _flatten_fields(member, (*path, position))
