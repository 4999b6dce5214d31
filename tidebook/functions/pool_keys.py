"""Pack and unpack pool key configs, and compute the hashes that identify a pool."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    lit,
    lower,
    lpad,
    raise_error,
    substring,
    unhex,
    when,
)

from tidebook.functions.amounts import FEE_SCALE, decimal_lit
from tidebook.functions.binary import BinarySlice
from tidebook.functions.keccak import keccak256


def split_config(config_column: str) -> list[Column]:
    """Decode ``extension``, ``fee`` and ``tick_spacing`` from a column of 32-byte configs in ``0x``-prefixed hex."""
    packed = f"unhex(substring({config_column}, 3))"
    return [
        expr(BinarySlice(packed, 0, 20).identifier()).alias("extension"),
        expr(BinarySlice(packed, 20, 8).fee()).alias("fee"),
        expr(BinarySlice(packed, 28, 4).integer(signed=False)).alias("tick_spacing"),
    ]


def pack_config(extension: Column, fee: Column, tick_spacing: Column) -> Column:
    """Encode a config, the inverse of :func:`split_config`. Fails the job if the fee does not fit in 8 bytes."""
    is_invalid_fee = (fee < 0) | (fee >= decimal_lit(FEE_SCALE))
    error_message = concat(
        lit("a pool's fee must be from 0 to 2^64 - 1, not "), fee.cast("string")
    )
    fee_digits = when(is_invalid_fee, raise_error(error_message)).otherwise(
        fee.cast("string")
    )
    return lower(
        concat(
            extension,
            lpad(conv(fee_digits, 10, 16), 16, "0"),
            lpad(F.hex(tick_spacing), 8, "0"),
        )
    )


def _hash_words(*values: Column) -> Column:
    words = (lpad(substring(value, 3, 64), 64, "0") for value in values)
    return concat(lit("0x"), lower(F.hex(keccak256(unhex(concat(*words))))))


def pool_id(token0: Column, token1: Column, config: Column) -> Column:
    """Compute the pool ID used by the core contract."""
    return _hash_words(token0, token1, config)


def pool_key_hash(core_address: Column, pool: Column) -> Column:
    """Compute a pool's key in the store. Unlike the pool ID, it is unique across core contracts."""
    return _hash_words(core_address, pool)
