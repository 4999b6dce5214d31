"""Generate small random exchange datasets rich in edge cases. All addresses, amounts and malformed logs are synthetic.

Values are drawn from small sets so that ties, boundary values and exact cancellations are common.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from random import Random

from tests.support.chain import (
    LAYOUTS,
    address,
    get_bit_width,
    pack_config,
    encode_log,
    pool_key,
    word,
)
from tests.support.rows import Row, RowTables
from tidebook.config import ZERO_ADDRESS, DEFAULT_CONTRACTS as CONTRACTS
from tidebook.sources.schemas import MERGED_FACTS

START_TIME = 1_750_000_000 // 3600 * 3600

_TOKENS = [ZERO_ADDRESS, *(address(0xA0 + i) for i in range(6))]
_LOCKERS = [CONTRACTS.positions, address(0xB1), address(0xB2)]
_WALLETS = [ZERO_ADDRESS] * 12 + [address(0xC00 + i) for i in range(30)]
_FEES = [0, 1, 2**64 // 10_000, 2**64 // 100, 2**63, 2**63 + 2**62]
_BOUNDS = [
    -88_700_000,
    -70_000,
    -65_536,
    -400,
    -1,
    0,
    1,
    300,
    20_000,
    65_536,
    88_700_000,
]
_TICKS = [*_BOUNDS[1:-1], -401, -30_000, 2, 3, 299, 19_999, 500_000]
_BLOCK_STEPS = [1, 1, 1, 2, 50, 4095, 4096, 9000]
_TIME_STEPS = [0, 0, 1, 299, 300, 600, 601, 900, 3600, 3600, 30_000, 86_400]


class DatasetBuilder:
    """Builds stored tables and a message stream that continues from them."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.tables: RowTables = defaultdict(list)
        self.block, self.time = 1000, START_TIME
        keys_by_hash = {
            key.pool_key_hash: key for key in (self._any_key(i) for i in range(24))
        }
        self.pools = list(keys_by_hash.values())
        self.tables["pool_keys"] = self.pools[:16]

    def _any_key(self, index: int) -> Row:
        extension = [
            ZERO_ADDRESS,
            CONTRACTS.twamm,
            CONTRACTS.oracle,
            CONTRACTS.twamm,
            CONTRACTS.mev_resist,
        ][index % 5]
        tokens = sorted(
            self.random.sample(_TOKENS[:3] if index % 2 == 0 else _TOKENS, 2)
        )
        tick_spacing = (
            0
            if extension == CONTRACTS.twamm
            else self.pick([0, 100] if index < 16 else [1, 2**32 - 1])
        )
        core_address = address(0xDEAD) if index in (7, 13) else CONTRACTS.core
        return pool_key(
            *tokens, self.pick(_FEES), tick_spacing, extension, core_address
        )

    def _size(self) -> int:
        return self.pick(
            [
                0,
                1,
                7,
                7,
                1000,
                self.random.randrange(10 ** self.pick([9, 19, 20, 28, 35])),
            ]
        )

    def _stored_pool(self) -> str:
        return self.pick([self.pools[0]] * 7 + self.pools[:14]).pool_key_hash

    def _position(self) -> Row:
        lower, upper = sorted(self.random.sample(_BOUNDS, 2))
        return Row(
            locker=self.pick(_LOCKERS),
            salt=word(self.random.randrange(12)),
            lower_bound=lower,
            upper_bound=upper,
        )

    def _emit(self, table: str, **columns) -> None:
        self.event += 1
        if self.random.random() < 0.6:
            self.transaction, self.event = self.transaction + 1, 0
        event_key = Row(
            event_id=self.block * 2**32 + self.transaction * 2**16 + self.event,
            block_number=self.block,
            transaction_index=self.transaction,
            event_index=self.event,
            transaction_hash=word(self.block * 1000 + self.transaction),
            emitter=CONTRACTS.core,
        )
        self.tables[table].append(Row(event_key, **columns))

    def _swap(self, pool_hash: str) -> None:
        sign0, sign1 = self.pick([(1, -1)] * 5 + [(-1, 1)] * 5 + [(1, 1), (-1, -1)])
        self._emit(
            "swaps",
            pool_key_hash=pool_hash,
            locker=self.pick(_LOCKERS),
            delta0=sign0 * self._size(),
            delta1=sign1 * self._size(),
            sqrt_ratio_after=str(
                self.random.randrange(2**100, 2 ** self.pick([101, 128, 150]))
            ),
            tick_after=self.pick(_TICKS),
            liquidity_after=self._size(),
        )

    def _update(self, position: Row, liquidity_delta: int) -> None:
        sign0, sign1 = (
            self.pick([1] * 7 + [-1]) * (-1 if liquidity_delta < 0 else 1)
            for _ in range(2)
        )
        deltas = dict(
            liquidity_delta=liquidity_delta,
            delta0=sign0 * self._size(),
            delta1=sign1 * self._size(),
        )
        self._emit("position_updates", **position, **deltas)

    def _collect(self, position: Row) -> None:
        self._emit(
            "position_fees_collected",
            **position,
            owner=position.locker,
            delta0=self._size(),
            delta1=self._size(),
        )

    def _activity(self, positions: list[Row]) -> None:
        pool_hash = self._stored_pool()
        position = self.pick(positions)
        match self.random.randrange(14):
            case 0 | 1 | 2:
                for _ in range(self.pick([1, 1, 2, 6])):
                    self._swap(
                        pool_hash if self.random.random() < 0.8 else self._stored_pool()
                    )
            case 3 | 4:
                self._update(
                    position,
                    self.pick([5, 5, -5, 0, 10**35 + 1, -(10**35) - 1, self._size()]),
                )
            case 5:
                self._update(position, 77)
                for _ in range(self.random.randrange(4)):
                    (
                        self._swap(position.pool_key_hash)
                        if self.random.random() < 0.7
                        else self._collect(position)
                    )
                self._update(position, -77)
            case 6:
                self._collect(position)
                self._emit(
                    "fees_accumulated",
                    pool_key_hash=pool_hash,
                    amount0=self._size(),
                    amount1=self._size(),
                )
            case 7:
                pool_hash = self.pick(self.pools[:15]).pool_key_hash
                self._emit(
                    "pool_initializations",
                    pool_key_hash=pool_hash,
                    tick=self.pick(_TICKS),
                    sqrt_ratio=str(2**128),
                )
            case 8 | 9:
                parties = dict(
                    from_address=self.pick(_WALLETS), to_address=self.pick(_WALLETS)
                )
                self._emit(
                    "position_transfers",
                    emitter=self.pick(_LOCKERS[:2]),
                    token_id=position.salt,
                    **parties,
                )
            case 10 | 11:
                start = self.time + self.pick([-86_400, -600, 0, 600, 3600, 10**6])
                period = dict(
                    start_time=start,
                    end_time=start + self.pick([600, 3600, 86_400, 10**7]),
                )
                rates = [self._size() // 1000, self.pick([0, 2**32 + 1])]
                for sign in self.pick([[1], [1], [1, -1], [-1], [1, 1]]):
                    deltas = {
                        f"sale_rate_delta{token_index}": sign * rate
                        for token_index, rate in enumerate(rates)
                    }
                    self._emit(
                        "twamm_order_updates",
                        pool_key_hash=pool_hash,
                        owner=address(1),
                        salt=word(1),
                        **period,
                        **deltas,
                    )
            case 12:
                rates = dict(
                    token0_sale_rate=self._size(), token1_sale_rate=self._size()
                )
                self._emit(
                    "twamm_virtual_order_executions", pool_key_hash=pool_hash, **rates
                )
            case 13:
                self._snapshot()

    def _snapshot(self) -> None:
        token = self.pick(_TOKENS[1:3])
        timestamp = self.pick(
            [self.time, self.time, self.time // 3600 * 3600, self.time - 7]
        )
        # One token's counter is very large, grows slowly and crosses a power of ten; the other's is non-monotonic.
        counter = (
            10**47 - 900 + (timestamp - START_TIME) // 100
            if token == _TOKENS[1]
            else self.pick([0, 5, self._size()])
        )
        self._emit(
            "oracle_snapshots",
            emitter=self.pick([CONTRACTS.oracle] * 3 + [address(0xE1)]),
            token=token,
            snapshot_block_timestamp=timestamp,
            snapshot_tick_cumulative=self.random.randrange(-(2**63), 2**63),
            snapshot_seconds_per_liquidity_cumulative=str(counter),
        )

    def store_blocks(self, count: int) -> DatasetBuilder:
        positions = [
            Row(self._position(), pool_key_hash=self._stored_pool()) for _ in range(30)
        ]
        positions += [
            Row(self._position(), pool_key_hash=key.pool_key_hash)
            for key in self.pools[14:16]
        ]
        for _ in range(count):
            self.block += self.pick(_BLOCK_STEPS)
            self.time += self.pick(_TIME_STEPS)
            self.transaction = self.event = 0
            self.tables["blocks"].append(
                Row(
                    block_number=self.block,
                    block_hash=word(self.block),
                    block_time=self.time,
                    inserted_at=self.time,
                )
            )
            for _ in range(self.pick([0, 2, 5, 12])):
                self._activity(positions)
        return self

    def _field(self, field_type: str) -> int:
        bits = get_bit_width(field_type)
        if field_type in "ah":
            return self.pick([1, 2, int(CONTRACTS.orders, 16)])
        if bits in (112, 128):
            return (
                self._size()
                // 1000
                * (self.pick([1, -1]) if field_type[0] == "i" else 1)
            )
        return self.pick(
            [0, 2**bits - 1, 2 ** (bits - 1), self.random.getrandbits(bits)]
        )

    def _log(self, tx_index: int, log_index: int) -> Row:
        route = self.pick(
            [
                *LAYOUTS,
                *["swaps", "position_updates"] * 3,
                "position_transfers",
                "twamm_order_updates",
            ]
        )
        key = self.pick(
            [
                key
                for key in self.pools
                if "twamm" not in route or key.extension == CONTRACTS.twamm
            ]
        )
        sell, buy = self.random.sample([key.token0, key.token1], 2)
        fields = {
            name: self._field(field_type) for name, field_type in LAYOUTS[route].items()
        }
        fields.update(
            key,
            config=pack_config(key),
            sell_token=sell,
            buy_token=buy,
            start_time=0,
            end_time=2**32 - 1,
        )
        fields.update(
            tick=self.pick(_TICKS),
            tick_after=self.pick(_TICKS),
            to_address=self.pick(_WALLETS),
        )
        if route.startswith("position"):
            fields.update(self._position(), token_id=self.random.randrange(12))
        if self.random.random() < 0.1:
            fields[
                self.pick(
                    [
                        "delta0",
                        "amount1",
                        "liquidity_after",
                        "end_time",
                        "refund_amount",
                    ]
                )
            ] = (
                10**38
            )
        log = Row(
            encode_log(route, tx_index, log_index, **fields),
            transaction_hash=word(0xABC00 + self.random.randrange(60)),
        )
        if self.random.random() < 0.3:
            log.update(
                {
                    name: "0x" + log[name][2:].upper()
                    for name in ("address", "data", "transaction_hash")
                }
            )
            log.update(
                topics=["0x" + topic[2:].upper() for topic in log.topics] or None
            )
        return (
            Row(log, **self.pick(self._damages(log)))
            if self.random.random() < 0.15
            else log
        )

    @staticmethod
    def _damages(log: Row) -> list[dict]:
        topics = log.topics or []
        malformed_payloads = [
            None,
            "",
            log.data[:-2],
            log.data + "00",
            log.data[:-1] + "g",
            log.data[:-1] + "\n",
            "1x" + log.data[2:],
        ]
        return [
            *(
                {"data": payload}
                for payload in (*malformed_payloads, log.data[:-2] + "é")
            ),
            *(
                {"topics": invalid_topics}
                for invalid_topics in (
                    topics[:-1],
                    [*topics, word(5)],
                    [*topics[:-1], None],
                    [*topics[:-1], "0x1"],
                )
            ),
            *(
                {field: value}
                for field in ("transaction_index", "log_index")
                for value in (None, -1, 32768)
            ),
            {"transaction_hash": None},
            {"address": None},
            {"address": address(0xF0)},
        ]

    def stream_messages(self, count: int) -> DatasetBuilder:
        """Generate a stream that replaces the last stored blocks and includes reorgs, duplicates and no-op messages."""
        chain = [
            (block.block_number, block.block_time)
            for block in self.tables["blocks"][:-2]
        ] or [(1000, START_TIME)]
        messages, seq = self.tables["stream_messages"], 0
        for message_index in range(count):
            seq += self.pick([1, 1, 2, 40_000, 65_536])
            random_value = self.random.random()
            if random_value < 0.2 and message_index > 2:
                del chain[max(len(chain) - self.pick([1, 1, 2, 4]), 1) :]
            if random_value < 0.08:
                messages.append(
                    Row(seq=seq, msg_type="invalidate", cursor_order_key=chain[-1][0])
                )
            elif random_value > 0.88:
                msg_type = self.pick(
                    ["heartbeat", "finalize", "Data", "data", "invalidate"]
                )
                cursor = None if msg_type == "invalidate" else 5
                messages.append(
                    Row(
                        seq=seq,
                        msg_type=msg_type,
                        production="live",
                        cursor_order_key=cursor,
                        block_number=5,
                    )
                )
            else:
                number = chain[-1][0] + self.pick([1, 1, 3, 5000])
                time = chain[-1][1] + self.pick(_TIME_STEPS[:-1])
                chain.append((number, time))
                logs = [
                    self._log(index // 2, self.pick([0, 32766]) + index % 2)
                    for index in range(self.pick([0, 6, 16]))
                ]
                data_message = Row(
                    seq=seq,
                    msg_type="data",
                    production=self.pick(["live", "live", "backfill", None]),
                    cursor_order_key=self.pick([number] * 4 + [None]),
                    block_number=number,
                    block_hash=self.pick([word(seq), "0x" + "AB" * 32, None]),
                    block_time=time,
                    logs=logs or self.pick([[], None]),
                    received_at=self.pick(
                        [None, time + Fraction(1500, 10**6), time - Fraction(1, 10**6)]
                    ),
                )
                messages += [data_message] * self.pick([1, 1, 1, 3])
        return self

    def dump_the_rest(self) -> DatasetBuilder:
        """Generate the backup cursor, leaving three blocks pending, and events for the remaining seven routes."""
        blocks = sorted(self.tables["blocks"], key=lambda block: block.block_number)
        self.tables["backup_cursor"] = [
            Row(
                order_key=block.block_number,
                unique_key=block.block_hash,
                last_updated=self.pick([START_TIME, self.time]),
            )
            for block in blocks[-6:-3]
        ]
        for block in blocks:
            self.block, self.transaction = block.block_number, 500
            amount = str(self.pick([0, self._size(), 2**256 - 1]))
            token = self.pick([*_TOKENS[:3], address(0xFF)])
            self._emit(
                "backup_protocol_fees_withdrawn",
                recipient=address(1),
                token=token,
                amount=amount,
            )
            route = self.pick([*MERGED_FACTS, "swaps", "Order_Transfers"])
            self._emit(
                "backup_other_events",
                route=route,
                extension=self.pick([address(3), None]),
                unlock_time="5",
            )
            for order in self.random.sample(self.tables["twamm_order_updates"], 1):
                order_key = order.only(
                    "pool_key_hash", "owner", "salt", "start_time", "end_time"
                )
                self._emit(
                    "backup_twamm_proceeds_withdrawals",
                    **order_key,
                    amount0=self._size(),
                    amount1=self._size(),
                )
        return self


def generate_random_dataset(
    seed: int, blocks: int = 120, messages: int = 90
) -> RowTables:
    """Return random backup tables and their message stream, with rows in no particular order."""
    builder = DatasetBuilder(seed).store_blocks(blocks).stream_messages(messages)
    for rows in builder.tables.values():
        builder.random.shuffle(rows)
    return dict(builder.dump_the_rest().tables)
