"""Test round-trip decoding of dynamic ABI types: strings, bytes and arrays of any length and nesting depth."""

from random import Random

from tests.support.chain import address, make_data_message, word
from tests.support.rows import Row
from tidebook.ingest.abi import Event
from tidebook.plans.declared_events import QUARANTINE_TABLE, Subscription, index_events
from tidebook.sources.schemas import EVENT_KEY_COLUMNS
from tidebook.sources.store import Store


def is_dynamic(value) -> bool:
    return (
        any(map(is_dynamic, value))
        if isinstance(value, tuple)
        else not isinstance(value, int)
    )


def encode(value) -> bytes:
    """ABI-encode a value. Lists represent dynamic arrays; tuples represent ABI tuples or fixed-length arrays."""
    if isinstance(value, int):
        return (value % 2**256).to_bytes(32, "big")
    if isinstance(value, str):
        return encode(value.encode())
    if isinstance(value, bytes):
        return encode(len(value)) + value + bytes(-len(value) % 32)
    if isinstance(value, list):
        return encode(len(value)) + encode(tuple(value))
    heads = b""
    tails = b""
    head_size = sum(
        32 if is_dynamic(member) else len(encode(member)) for member in value
    )
    for member in value:
        heads += encode(head_size + len(tails) if is_dynamic(member) else member)
        tails += encode(member) if is_dynamic(member) else b""
    return heads + tails


def index_and_collect_fields(
    store,
    messages,
    declaration: str,
    payloads: list[bytes | str | None],
    topics: tuple[int, ...] = (),
):
    """Index one log per payload and return a DataFrame of decoded fields and the positions of rejected logs."""
    event = Event.parse(declaration)
    base_log = Row(
        address=address(9),
        topics=[event.topic, *map(word, topics)],
        transaction_hash=word(1),
    )
    hex_payloads = (
        f"0x{payload.hex()}" if isinstance(payload, bytes) else payload
        for payload in payloads
    )
    logs = (
        Row(base_log, data=payload, transaction_index=0, log_index=i)
        for i, payload in enumerate(hex_payloads)
    )
    with store.transaction() as tx:
        index_events(
            tx,
            messages(make_data_message(1, 5, *logs)),
            [Subscription("probes", event)],
        )
    reloaded = Store(store.spark, store.root)
    rejected = sorted(
        row.log_position
        for row in reloaded[QUARANTINE_TABLE].where("reason = 'malformed'").collect()
    )
    return reloaded["probes"].orderBy("event_id").drop(*EVENT_KEY_COLUMNS), rejected


def test_encoder_matches_abi_spec_example():
    numbers = [0x40, 0x140, 2, 0x40, 0xA0, 2, 1, 2, 1, 3, 3, 0x60, 0xA0, 0xE0]
    encoded_strings = (
        len(text).to_bytes(32, "big") + text.ljust(32, b"\0")
        for text in (b"one", b"two", b"three")
    )
    expected = b"".join(
        [*(number.to_bytes(32, "big") for number in numbers), *encoded_strings]
    )
    assert encode(([[1, 2], [3]], ["one", "two", "three"])) == expected


def test_random_values_round_trip(store, messages):
    declaration = """Probed(string indexed topic, string memo, (int32 x, bool y) flat, bytes blob, int256[][] grid,
        (address to, uint256 amount, int16[2] ticks)[] payments, (uint96, string[2] labels, bytes[] parts) extra,
        (bool, bool) indexed flags)"""
    rng = Random(1)

    def make_list(factory):
        return [factory() for _ in range(rng.choice([0, 1, 2, 5]))]

    def make_string():
        return "".join(rng.choices("a é😀'", k=rng.choice([0, 1, 31, 32, 33, 2000])))

    def make_bytes():
        return rng.randbytes(rng.choice([0, 1, 31, 32, 33, 64]))

    def make_int256():
        return rng.choice([0, -1, 2**255 - 1, -(2**255), rng.getrandbits(256) - 2**255])

    def make_payment():
        return (
            rng.getrandbits(160),
            make_int256() % 2**256,
            (-(2**15), rng.getrandbits(15)),
        )

    payloads, expected = [], []
    for i in range(40):
        memo, blob, grid, payments = (
            make_string(),
            make_bytes(),
            make_list(lambda: make_list(make_int256)),
            make_list(make_payment),
        )
        uint96_value, labels, parts = (
            rng.getrandbits(96),
            (make_string(), make_string()),
            make_list(make_bytes),
        )
        payloads.append(
            encode(
                (memo, (-i, i % 2), blob, grid, payments, (uint96_value, labels, parts))
            )
        )
        nested_fields = (
            [list(map(str, row)) for row in grid],
            [(address(to), str(amount), list(ticks)) for to, amount, ticks in payments],
            (uint96_value, list(labels), [f"0x{part.hex()}" for part in parts]),
        )
        expected.append(
            (word(7), memo, -i, i % 2 == 1, f"0x{blob.hex()}", *nested_fields, word(8))
        )

    events_df, rejected = index_and_collect_fields(
        store, messages, declaration, payloads, topics=(7, 8)
    )
    assert events_df.collect() == expected and not rejected
    assert events_df.columns[:5] == ["topic_hash", "memo", "x", "y", "blob"]
    assert events_df.dtypes[5:] == [
        ("grid", "array<array<string>>"),
        ("payments", "array<struct<to:string,amount:string,ticks:array<int>>>"),
        (
            "extra",
            "struct<field_0:decimal(38,0),labels:array<string>,parts:array<string>>",
        ),
        ("flags_hash", "string"),
    ]


def test_rejects_invalid_lengths_and_offsets(store, messages):
    valid = encode((b"\xffok", [[1], [2]]))

    def replace_word(index: int, value: int) -> bytes:
        return valid[: 32 * index] + encode(value) + valid[32 * (index + 1) :]

    # These payloads are intentionally malformed. In the last, 1,000 row offsets point to the same 1,000-element array.
    length_and_offset_indices = (0, 1, 2, 4, 5, 6, 7, 9)
    invalid_values = (33, len(valid), 2**31, 2**32 - 1, 2**64 + 64, -1)
    malformed = [
        replace_word(index, value)
        for index in length_and_offset_indices
        for value in invalid_values
    ]
    malformed += [
        *(valid[:size] for size in range(0, len(valid), 16)),
        valid + bytes(32),
        None,
        "",
        f"0x{valid.hex()}0",
    ]
    malformed.append(encode((64, 96, 0, 1000, *[32_000] * 1000, 1000, *range(1000))))

    events_df, rejected = index_and_collect_fields(
        store, messages, "Probed(string memo, uint16[][] grid)", [valid, *malformed]
    )
    assert events_df.collect() == [("�ok", [[1], [2]])]
    assert rejected == list(range(1, len(malformed) + 1))
