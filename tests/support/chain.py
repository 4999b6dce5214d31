"""Log encoding helpers and a reference indexer that processes messages sequentially using Python integers.

The byte layouts are deliberately duplicated here so that tests can catch errors in the library's layouts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa

from tests.support.rows import Row, RowTables
from tidebook.config import DEFAULT_CONTRACTS as CONTRACTS
from tidebook.functions.keccak import hash_batch
from tidebook.ingest.routes import ROUTES

# Field types: a = address, h = 32 bytes, uN/iN = unsigned/signed N-bit integer, f96 = compact sqrt ratio.
_ORDER_LAYOUT = (
    "owner:a salt:h sell_token:a buy_token:a fee:u64 start_time:u256 end_time:u256"
)
_LAYOUTS = {
    "swaps": "locker:a pool_id:h delta0:i128 delta1:i128 liquidity_after:u128 sqrt_ratio_after:f96 tick_after:i32",
    "pool_initializations": "pool_id:h token0:a token1:a config:h tick:i32 sqrt_ratio:f96",
    "position_updates": "locker:a pool_id:h salt:h lower_bound:i32 upper_bound:i32 liquidity_delta:i128"
    " delta0:i128 delta1:i128",
    "position_fees_collected": "pool_id:h salt:h owner:a lower_bound:i32 upper_bound:i32 delta0:u128 delta1:u128",
    "protocol_fees_withdrawn": "recipient:a token:a amount:u256",
    "fees_accumulated": "pool_id:h amount0:u128 amount1:u128",
    "extension_registrations": "extension:a",
    "position_transfers": "from_address:a to_address:a token_id:h",
    "order_transfers": "from_address:a to_address:a token_id:h",
    "oracle_snapshots": "token:a snapshot_tick_cumulative:i64 snapshot_seconds_per_liquidity_cumulative:u160"
    " snapshot_block_timestamp:u32",
    "twamm_virtual_order_executions": "pool_id:h token0_sale_rate:u112 token1_sale_rate:u112",
    "twamm_order_updates": f"{_ORDER_LAYOUT} value:i112",
    "twamm_proceeds_withdrawals": f"{_ORDER_LAYOUT} value:u128",
    "incentives_funded": "owner:a token:a root:h amount_next:u128",
    "incentives_refunded": "owner:a token:a root:h refund_amount:u128",
    "token_wrapper_deployed": "underlying_token:a unlock_time:u256 token_wrapper:a",
}
LAYOUTS = {
    route: dict(field.split(":") for field in layout.split())
    for route, layout in _LAYOUTS.items()
}
_DECIMAL_STRING_FIELDS = {
    "amount",
    "unlock_time",
    "snapshot_seconds_per_liquidity_cumulative",
}


def address(number: int) -> str:
    return f"0x{number:040x}"


def word(number: int) -> str:
    return f"0x{number:064x}"


def pack_config(key: Row) -> str:
    return word((int(key.extension, 16) << 96) + (key.fee << 32) + key.tick_spacing)


@cache
def hash_words(*values: str) -> str:
    message = b"".join(int(value, 16).to_bytes(32, "big") for value in values)
    return "0x" + hash_batch(pa.array([message]))[0].as_py().hex()


def pool_key(
    token0: str,
    token1: str,
    fee: int,
    tick_spacing: int,
    extension: str,
    core: str = CONTRACTS.core,
) -> Row:
    key = Row(
        core_address=core,
        token0=token0,
        token1=token1,
        fee=fee,
        tick_spacing=tick_spacing,
        extension=extension,
    )
    pool_id = hash_words(token0, token1, pack_config(key))
    return Row(key, pool_id=pool_id, pool_key_hash=hash_words(core, pool_id))


def get_bit_width(field_type: str) -> int:
    return {"a": 160, "h": 256}.get(field_type) or int(field_type[1:])


def _get_hex_width(route: str, field_type: str) -> int:
    return 64 if ROUTES[route].topic else get_bit_width(field_type) // 4


def encode_log(
    route: str, transaction_index: int = 0, log_index: int = 0, **fields
) -> Row:
    """Encode a well-formed log. Omitted fields default to zero, and sqrt ratios must be in compact form."""
    parts = []
    for name, field_type in LAYOUTS[route].items():
        value = fields.get(name, 0)
        digits = _get_hex_width(route, field_type)
        parts.append(
            f"{(int(value, 16) if isinstance(value, str) else value) % 16**digits:0{digits}x}"
        )
    topics = [ROUTES[route].topic] if ROUTES[route].topic else []
    if route.endswith("_transfers"):
        topics, parts = [*topics, *(f"0x{part}" for part in parts)], []
    return Row(
        address=getattr(CONTRACTS, ROUTES[route].contract),
        topics=topics,
        data="0x" + "".join(parts),
        transaction_index=transaction_index,
        log_index=log_index,
        transaction_hash=word(transaction_index),
    )


def make_pool_init_log(key: Row, transaction_index: int = 0, tick: int = 0) -> Row:
    """Build a pool initialization log."""
    return encode_log(
        "pool_initializations",
        transaction_index,
        **key,
        config=pack_config(key),
        tick=tick,
    )


def make_data_message(seq: int, block_number: int, *logs: Row, **overrides) -> Row:
    """Build a live data message. Blocks are ten minutes apart unless ``block_time`` is given."""
    message = Row(
        seq=seq,
        msg_type="data",
        production="live",
        cursor_order_key=block_number,
        logs=list(logs),
    )
    message.update(
        block_number=block_number, block_hash=word(seq), block_time=600 * block_number
    )
    return Row(message, **overrides)


def make_invalidate_message(seq: int, cursor: int) -> Row:
    return Row(seq=seq, msg_type="invalidate", cursor_order_key=cursor)


def get_route(log: Row) -> str | None:
    first_topic = [topic and topic.lower() for topic in log.topics or []][:1]
    for route in ROUTES.values():
        matches_contract = (log.address or "").lower() == getattr(
            CONTRACTS, route.contract
        )
        if matches_contract and first_topic == ([route.topic] if route.topic else []):
            return route.name
    return None


def decode_log(route: str, log: Row) -> Row | str:
    """Return the log's decoded fields, or the rejection reason if it is invalid."""
    layout = LAYOUTS[route]
    data = "0x" if log.data is None else log.data.lower()
    if route.endswith("_transfers"):
        topics = [(topic or "").lower() for topic in log.topics[1:]]
        if data != "0x" or not all(
            re.fullmatch("0x[0-9a-f]{64}", topic) for topic in topics
        ):
            return "malformed"
        data = "0x" + "".join(topic[2:] for topic in topics)
    if not re.fullmatch(
        f"0x[0-9a-f]{{{sum(_get_hex_width(route, kind) for kind in layout.values())}}}",
        data,
    ):
        return "malformed"
    if log.transaction_hash is None or any(
        i not in range(32768) for i in (log.transaction_index, log.log_index)
    ):
        return "malformed"

    fields, remaining = Row(), data[2:]
    for name, field_type in layout.items():
        digits = _get_hex_width(route, field_type)
        bits = get_bit_width(field_type)
        value = int(remaining[:digits], 16) % 2**bits
        remaining = remaining[digits:]
        if field_type[0] == "i" and value >= 2 ** (bits - 1):
            value -= 2**bits
        if (
            bits == 128
            and abs(value) >= 10**38
            or name in ("start_time", "end_time")
            and value >= 2**32
        ):
            return "out_of_range"
        if field_type in "ah":
            value = f"0x{value:0{bits // 4}x}"
        elif field_type == "f96":
            value = str(value % 2**94 * 2 ** (2 + 32 * (value // 2**94)))
        fields[name] = str(value) if name in _DECIMAL_STRING_FIELDS else value
    return fields


def is_data_message(message: Row) -> bool:
    return message.msg_type == "data" and None not in (
        message.get("block_number"),
        message.get("block_time"),
    )


def cut_of(message: Row) -> int | None:
    if is_data_message(message):
        return message.block_number
    cursor = message.get("cursor_order_key")
    return (
        cursor + 1 if message.msg_type == "invalidate" and cursor is not None else None
    )


@dataclass
class ReplayResult:
    """Indexer output: deduplicated messages, deliveries and logs with their status, and the final tables."""

    messages: list[Row]
    deliveries: list[Row]
    logs: list[Row]
    tables: RowTables
    cursor: int | None

    def events(self, *routes: str) -> list[Row]:
        return [
            log
            for log in self.logs
            if log.route in (routes or LAYOUTS) and log.reason is None
        ]

    def live_events(self, *routes: str) -> list[Row]:
        return sorted(
            (event for event in self.events(*routes) if event.live),
            key=lambda event: event.event_id,
        )


def replay(stored: RowTables, messages: list[Row]) -> ReplayResult:
    messages = [
        Row(message)
        for _, message in sorted({message.seq: message for message in messages}.items())
    ]
    canonical_blocks, cursor, min_rollback_block = [], None, float("inf")
    for message in messages:
        if (rollback_block := cut_of(message)) is not None:
            while (
                canonical_blocks and canonical_blocks[-1].block_number >= rollback_block
            ):
                canonical_blocks.pop()["orphaned_by_seq"] = message.seq
            if is_data_message(message):
                message["orphaned_by_seq"] = None
                canonical_blocks.append(message)
            min_rollback_block = min(min_rollback_block, rollback_block)
            cursor = (
                cursor
                if message.get("cursor_order_key") is None
                else message.cursor_order_key
            )

    deliveries = [message for message in messages if is_data_message(message)]
    pool_keys = {
        (key.core_address, key.pool_id): Row(key, is_new=False)
        for key in stored.get("pool_keys", [])
    }
    logs, twamm_registered = [], False
    for delivery in deliveries:
        block_logs = [
            _parse_log(delivery, position, log)
            for position, log in enumerate(delivery.get("logs") or [])
        ]
        valid_logs = [log for log in block_logs if log.route and log.reason is None]
        for log in valid_logs:
            if log.route == "pool_initializations":
                pool_keys.setdefault(
                    (log.emitter, log.pool_id), _get_initialized_pool_key(log)
                )
            elif (
                log.route == "extension_registrations"
                and log.live
                and log.extension == CONTRACTS.twamm
            ):
                twamm_registered = True
        for log in valid_logs:
            if "pool_id" in log or "sell_token" in log:
                key = (
                    _find_pool(log, pool_keys)
                    if twamm_registered or log.emitter != CONTRACTS.twamm
                    else None
                )
                log.update(Row(key, **log) if key else {"reason": "unknown_pool"})
        logs += block_logs

    tables = {"pool_keys": list(pool_keys.values())}
    for name in ("blocks", *LAYOUTS):
        tables[name] = [
            row for row in stored.get(name, []) if row.block_number < min_rollback_block
        ]
    for block in canonical_blocks:
        tables["blocks"].append(
            Row(block, block_hash=(block.get("block_hash") or word(0)).lower())
        )
    result = ReplayResult(messages, deliveries, logs, tables, cursor)
    for event in result.live_events():
        tables[event.route].append(event)
    return result


def _parse_log(delivery: Row, position: int, log: Row) -> Row:
    row = delivery.only(
        "seq",
        "block_number",
        "block_time",
        "orphaned_by_seq",
        log_position=position,
        reason=None,
    )
    row.update(
        log,
        route=get_route(log),
        live=delivery.orphaned_by_seq is None,
        event_index=log.log_index,
    )
    row.update(emitter=log.address and log.address.lower())
    row.update(transaction_hash=log.transaction_hash and log.transaction_hash.lower())
    if row.route is None:
        return row
    fields = decode_log(row.route, log)
    if isinstance(fields, str):
        return Row(row, reason=fields)
    row.update(
        fields,
        event_id=row.block_number * 2**32
        + log.transaction_index * 2**16
        + log.log_index,
    )
    if "sell_token" in fields:
        value0, value1 = (
            (0, row.value) if row.sell_token > row.buy_token else (row.value, 0)
        )
        row.update(
            sale_rate_delta0=value0,
            sale_rate_delta1=value1,
            amount0=value0,
            amount1=value1,
        )
    return row


def unpack_config(config: str) -> Row:
    packed = int(config, 16)
    return Row(
        extension=address(packed >> 96),
        fee=(packed >> 32) % 2**64,
        tick_spacing=packed % 2**32,
    )


def _get_initialized_pool_key(log: Row) -> Row:
    key = log.only(
        "pool_id",
        "token0",
        "token1",
        core_address=log.emitter,
        is_new=True,
        **unpack_config(log.config),
    )
    return Row(key, pool_key_hash=hash_words(log.emitter, log.pool_id))


def _find_pool(log: Row, pool_keys: dict[tuple[str, str], Row]) -> Row | None:
    if "pool_id" in log:
        return pool_keys.get((CONTRACTS.core, log.pool_id))
    return pool_keys.get(
        (
            CONTRACTS.core,
            pool_key(
                *sorted([log.sell_token, log.buy_token]), log.fee, 0, log.emitter
            ).pool_id,
        )
    )
