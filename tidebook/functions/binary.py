"""SQL expressions that decode big-endian fields from a binary value.

A log has dozens of fields, so these helpers build SQL strings that can be sent to the JVM in a single call.
"""

from __future__ import annotations

from dataclasses import dataclass

from tidebook.sources.schemas import AMOUNT_TYPE, FEE_TYPE

_AMOUNT_LIMIT = 10**38
SQRT_RATIO_HEX_LENGTH = 48


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, so ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


@dataclass(frozen=True)
class BinarySlice:
    """A slice of ``size`` bytes at zero-based ``offset`` in the binary SQL expression ``source``."""

    source: str
    offset: int
    size: int

    def first(self, size: int) -> BinarySlice:
        return BinarySlice(self.source, self.offset, size)

    def last(self, size: int) -> BinarySlice:
        return BinarySlice(self.source, self.offset + self.size - size, size)

    def raw(self) -> str:
        return f"substring({self.source}, {self.offset + 1}, {self.size})"

    def bare_hex(self) -> str:
        return f"hex({self.raw()})"

    def identifier(self) -> str:
        """Format an address or hash as lowercase ``0x``-prefixed hex."""
        return f"concat('0x', lower({self.bare_hex()}))"

    def integer(self, signed: bool) -> str:
        """Decode up to 8 bytes as a ``bigint``. A full 8-byte value is always read as two's complement."""
        value = f"bigint(conv({self.bare_hex()}, 16, -10))"
        pad_bits = 64 - 8 * self.size
        return (
            f"shiftright(shiftleft({value}, {pad_bits}), {pad_bits})"
            if signed and pad_bits
            else value
        )

    def fee(self) -> str:
        """Decode an unsigned 8-byte fee."""
        return f"CAST(conv({self.bare_hex()}, 16, 10) AS {FEE_TYPE})"

    def amount(self, signed: bool) -> str:
        """Decode 9 to 16 bytes as an exact amount. Use :meth:`exceeds_amount` to detect overflow.

        The low 8 bytes are read as signed and the borrow is added to the high part. The product is
        then the multiple of 2^64 nearest to the result, and overflows only if the result does.
        """
        high = self.first(self.size - 8).integer(signed)
        low = self.last(8).integer(signed=True)
        return (
            f"CAST({high} + IF({low} < 0, 1, 0) AS {AMOUNT_TYPE}) * {2**64}BD + {low}"
        )

    def exceeds_amount(self, signed: bool) -> str:
        """Build a predicate that checks whether a 16-byte integer exceeds 38 digits."""
        upper_bound = 2**128 - (_AMOUNT_LIMIT if signed else 1)
        return f"{self.raw()} BETWEEN X'{_AMOUNT_LIMIT:032x}' AND X'{upper_bound:032x}'"

    def is_nonzero(self) -> str:
        return f"{self.raw()} != X'{'00' * self.size}'"

    def sqrt_ratio_hex(self) -> str:
        """Expand a 12-byte compact sqrt ratio to its 64.128 fixed-point value, as unprefixed hex.

        The value is the low 94 bits times ``2^(2 + 32 * e)``, where ``e`` is the top two bits.
        """
        high = self.first(6).integer(signed=False)
        low = self.last(6).integer(signed=False)
        mask = 2**48 - 1
        halves = (
            f"shiftleft({high}, 2) & {mask} | shiftright({low}, 46)",
            f"shiftleft({low}, 2) & {mask}",
        )
        mantissa = ", ".join(f"lpad(hex({half}), 12, '0')" for half in halves)
        zeros = f"repeat('00000000', int(shiftright({high}, 46)))"
        return f"lpad(concat({mantissa}, {zeros}), {SQRT_RATIO_HEX_LENGTH}, '0')"
