"""SQL builders that resolve the lengths and offsets of dynamic ABI data in the binary ``payload``.

The *heads* of a tuple's or array's members are stored contiguously, starting at ``base``. A static member's head is
its value. A dynamic member's head is the offset from ``base`` to its ``tail``, which holds the value.
Byte strings and variable-length arrays are length-prefixed.
"""

from __future__ import annotations

from tidebook.functions.binary import BinarySlice, sql_let
from tidebook.ingest.abi import BYTE_STRING_TYPES, WORD_BYTES, AbiType


def word_at(position: str) -> BinarySlice:
    return BinarySlice(
        f"substring(payload, int({position}) + 1, {WORD_BYTES})", 0, WORD_BYTES
    )


def read_size_sql(position: str) -> str:
    """Build SQL that reads a length or offset word, returning null if it is missing or exceeds the payload length."""
    word = word_at(position)
    size = word.last(4).integer(signed=False)
    overflows = word.first(WORD_BYTES - 4).is_nonzero()
    validated_size = f"IF({overflows} OR {size} > length(payload), NULL, {size})"
    return f"IF({position} + {WORD_BYTES} <= length(payload), {validated_size}, NULL)"


def tail_position_sql(head: str) -> str:
    return f"base + {read_size_sql(head)}"


def element_heads_sql(element: AbiType) -> str:
    """Build SQL for the head positions of a variable-length array's elements."""
    return f"transform(array_repeat(base, int({_ARRAY_LENGTH_SQL})), (origin, n) -> origin + {element.head_size}L * n)"


def value_end_sql(value_type: AbiType, start: str) -> str:
    """Build SQL that returns the exclusive end position of the value at ``start``, or null if tails are not contiguous.

    Compilers always use this strict encoding. Logs are untrusted input, and overlapping tails would let a small log
    decode into billions of values. Requiring contiguous tails keeps decoding cost linear in the log size.
    """
    if value_type.abi_type in BYTE_STRING_TYPES:
        return f"{start} + {WORD_BYTES} + ({read_size_sql(start)} + {WORD_BYTES - 1}) div {WORD_BYTES} * {WORD_BYTES}"
    if element := value_type.element:
        end = f"base + {element.head_size} * {_ARRAY_LENGTH_SQL}"
        if element.is_dynamic:
            end = f"aggregate({element_heads_sql(element)}, {end}, (tail, head) -> {_tail_end_sql(element, 'head')})"
        return sql_let("base", f"{start} + {WORD_BYTES}", end)
    end = f"base + {sum(member.head_size for member in value_type.members)}"
    for offset, member in value_type.placed_members():
        if member.is_dynamic:
            end = sql_let("tail", end, _tail_end_sql(member, f"base + {offset}"))
    return sql_let("base", start, end)


def _tail_end_sql(member: AbiType, head: str) -> str:
    return (
        f"IF({tail_position_sql(head)} = tail, {value_end_sql(member, 'tail')}, NULL)"
    )


_ARRAY_LENGTH_SQL = read_size_sql(f"base - {WORD_BYTES}")
