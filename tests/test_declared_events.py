"""Test deriving topics and layouts from event declarations, for both exchange and third-party events."""

import json
from dataclasses import replace
from random import Random

import pytest

from tests.support.chain import (
    address,
    make_data_message,
    make_invalidate_message,
    word,
)
from tests.support.nodes import SWAPS_ONLY_CONFIG
from tests.support.rows import Row, assert_rows_equal, collect_rows
from tidebook.cli import main
from tidebook.config import DEFAULT_CONTRACTS as CONTRACTS
from tidebook.ingest.abi import Event
from tidebook.ingest.routes import ROUTES
from tidebook.plans.declared_events import (
    QUARANTINE_TABLE,
    TOKEN_TRANSFER_SIGNATURE,
    Subscription,
    index_events,
)
from tidebook.plans.journal import JournalPrunedError
from tidebook.sources.schemas import EVENT_KEY_COLUMNS
from tidebook.sources.store import Store
from tidebook.streaming.declared_events import DeclaredEvents
from tidebook.streaming.indexer import Indexer

ALL_LOGS_CONFIG = replace(SWAPS_ONLY_CONFIG, journals_all_logs=True)
TRANSFER_SUBSCRIPTION = Subscription("transfers", Event.parse(TOKEN_TRANSFER_SIGNATURE))

# Prefixes of the on-chain topic hashes for these events.
TOPICS = {
    "pool_initializations": "0x5e4688b340694b7c",
    "position_updates": "0xa2d4008be4187c63",
    "position_fees_collected": "0xbb3992d83c721f12",
    "protocol_fees_withdrawn": "0x8fc241308ffc1781",
    "fees_accumulated": "0xf7e050d866774820",
    "extension_registrations": "0xec1256266e470abb",
    "position_transfers": "0xddf252ad1be2c89b",
    "order_transfers": "0xddf252ad1be2c89b",
    "twamm_order_updates": "0x7c8a7287149dd38c",
    "twamm_proceeds_withdrawals": "0x7fce005f86d524b7",
    "incentives_funded": "0x15cbc3785d6c225d",
    "incentives_refunded": "0xd6206cb67c5fd501",
    "token_wrapper_deployed": "0xd156160e7e47c8bd",
}


def make_event_log(
    event: Event,
    emitter: str,
    log_index: int,
    indexed: list[int],
    non_indexed: list[int],
) -> Row:
    topics, words = (
        [word(value % 2**256) for value in values] for values in (indexed, non_indexed)
    )
    log = Row(
        address=emitter,
        topics=[event.topic, *topics],
        data="0x" + "".join(hex_word[2:] for hex_word in words),
    )
    return Row(log, transaction_index=0, log_index=log_index, transaction_hash=word(1))


def test_derived_topics_match_on_chain_topics():
    assert {
        name: route.topic[:18] for name, route in ROUTES.items() if route.topic
    } == TOPICS


def test_declaration_and_json_abi_produce_same_fields():
    event = Event.parse(
        "event Moved(address indexed owner, (uint cost, (int32 x, int32 y)[2] ends) leg, bool);"
    )
    ends = {
        "type": "tuple[2]",
        "components": [{"name": name, "type": "int32"} for name in "xy"],
    }
    leg = {
        "type": "tuple",
        "indexed": False,
        "components": [{"name": "cost", "type": "uint256"}, ends],
    }
    inputs = [
        {"name": "owner", "type": "address", "indexed": True},
        leg,
        {"name": "", "type": "bool"},
    ]
    assert event == Event.from_abi(
        {"type": "event", "name": "Moved", "inputs": inputs, "anonymous": False}
    )
    assert event.signature == "Moved(address,(uint256,(int32,int32)[2]),bool)"
    expected_columns = [
        "owner",
        "cost",
        "x_1_1_0_0",
        "y_1_1_0_1",
        "x_1_1_1_0",
        "y_1_1_1_1",
        "field_2",
    ]
    assert list(Subscription("moves", event).columns.values()) == expected_columns


@pytest.mark.parametrize(
    "declaration",
    [
        *(
            "E(text)",
            "E(bytes33)",
            "E(uint8[0])",
            "E(uint7[])",
            "E(uint7)",
            "E(()[])",
            "E((bool)",
            "E(bool))",
            "E",
        ),
        *("E(bool a b)", "E(bool,)", f"E({', '.join(['bool indexed'] * 4)})"),
    ],
)
def test_rejects_invalid_declaration(declaration):
    with pytest.raises(ValueError):
        Event.parse(declaration)


def test_indexes_new_event_from_declaration(store, messages):
    abi_types = [
        "int8",
        "uint24",
        "uint32",
        "int56",
        "int64",
        "uint64",
        "int72",
        "uint120",
        "int128",
        "int256",
        "uint256",
    ]
    integer_fields = ", ".join(
        f"{abi_type} an{abi_type.title()}" for abi_type in abi_types
    )
    event = Event.parse(
        f"Probed(bytes3 tag, ({integer_fields}) numbers, int16 indexed from, bool emitter)"
    )
    rng, logs, expected = Random(1), [], []
    for log_index, fraction in enumerate(
        [0, 0.5, 1, *(rng.random() for _ in range(20))]
    ):
        sizes = {abi_type: 2 ** int(abi_type.strip("uint")) for abi_type in abi_types}
        offsets = {
            abi_type: min(int(fraction * 2**53) * size >> 53, size - 1)
            for abi_type, size in sizes.items()
        }
        values = {
            abi_type: offsets[abi_type] - size // 2 * (abi_type[0] == "i")
            for abi_type, size in sizes.items()
        }
        words = [0xC0FFEE << 232, *values.values(), log_index % 2]
        logs.append(
            make_event_log(event, address(0xAB).upper(), log_index, [-log_index], words)
        )
        numbers = {
            f"an_{abi_type}": str(value) if sizes[abi_type] > 2**120 else value
            for abi_type, value in values.items()
        }
        expected.append(
            Row(
                numbers,
                tag="0xc0ffee",
                emitter_3=log_index % 2 == 1,
                **{"from": -log_index},
            )
        )

    with store.transaction() as tx:
        index_events(
            tx,
            messages(make_data_message(1, 5, *logs)),
            [Subscription("probes", event, [address(0xAB)])],
        )
    assert_rows_equal(
        Store(store.spark, store.root)["probes"].drop(*EVENT_KEY_COLUMNS), expected
    )


def test_indexes_third_party_transfers_and_quarantines_malformed_logs(
    spark, tmp_path, messages
):
    event = Event.parse(TOKEN_TRANSFER_SIGNATURE)
    token = address(0x70)
    valid = make_event_log(event, token, 0, [1, 2], [2**256 - 1])
    # These three logs are intentionally malformed.
    malformed = [
        make_event_log(event, token, 1, [1, 2, 3], []),
        Row(valid, data=valid.data[:-1] + "z"),
        Row(valid, log_index=-1),
    ]
    ignored = [
        Row(valid, address=emitter)
        for emitter in (CONTRACTS.positions, CONTRACTS.mev_resist, None)
    ]
    canonical = make_data_message(
        2, 5, valid, *malformed, *ignored, Row(valid, topics=None), None
    )
    messages(
        make_data_message(1, 5, valid, *malformed), canonical, canonical
    ).write.parquet(f"{tmp_path}/messages")
    (tmp_path / "events.json").write_text(
        json.dumps([{"table": "transfers", "event": TOKEN_TRANSFER_SIGNATURE}])
    )

    path_args = ["--store", f"{tmp_path}/store", "--messages", f"{tmp_path}/messages"]
    main(["events", f"{tmp_path}/events.json", *path_args], spark)
    store = Store(spark, tmp_path / "store")
    (transfer,) = collect_rows(store["transfers"])
    assert list(transfer.values())[5:] == [
        token,
        address(1),
        address(2),
        str(2**256 - 1),
    ]
    rejected_df = store[QUARANTINE_TABLE].select(
        "seq", "log_position", "route", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        (2, log_position, "transfers", "malformed") for log_position in (1, 2, 3)
    ]


def make_transfer_block(seq: int, block_number: int) -> Row:
    """Build a data message with one valid transfer of value `seq` and one intentionally malformed transfer."""
    valid = make_event_log(TRANSFER_SUBSCRIPTION.event, address(0x70), 0, [1, 2], [seq])
    return make_data_message(
        seq, block_number, valid, Row(valid, log_index=1, data="0x")
    )


def collect_transfer_values(store: Store, table: str = "transfers") -> list[int]:
    values = sorted(int(row.value) for row in store[table].collect())
    assert sorted(row.seq for row in store[QUARANTINE_TABLE].collect()) == values
    return values


def test_indexer_maintains_declared_events_across_reorgs_rollbacks_and_late_messages(
    store, messages
):
    indexer = Indexer(
        store,
        ALL_LOGS_CONFIG,
        [DeclaredEvents([TRANSFER_SUBSCRIPTION], ALL_LOGS_CONFIG)],
    )
    indexer.recover()
    steps = [
        (
            [
                make_transfer_block(1, 10),
                make_transfer_block(2, 11),
                make_transfer_block(3, 12),
            ],
            [1, 2, 3],
        ),
        (
            [
                make_transfer_block(3, 12),
                make_transfer_block(5, 12),
                make_transfer_block(6, 13),
            ],
            [1, 2, 5, 6],
        ),
        ([make_invalidate_message(7, 12)], [1, 2, 5]),
        ([make_transfer_block(4, 11)], [1, 4, 5]),
    ]
    first_part_paths = set()
    for batch, expected in steps:
        indexer.apply(messages(*batch))
        assert collect_transfer_values(store) == expected
        first_part_paths.add(store.current.parts["transfers"][0].path)
    assert len(first_part_paths) == 1


def test_new_subscription_backfills_only_where_journal_has_all_logs(store, messages):
    def make_indexer(table: str = "transfers", from_seq: int | None = None) -> Indexer:
        return Indexer(
            store,
            ALL_LOGS_CONFIG,
            [
                DeclaredEvents(
                    [replace(TRANSFER_SUBSCRIPTION, table=table)],
                    ALL_LOGS_CONFIG,
                    from_seq,
                )
            ],
        )

    Indexer(store, SWAPS_ONLY_CONFIG, views=[]).apply(
        messages(make_transfer_block(1, 10))
    )
    with pytest.raises(ValueError, match="all logs"):
        DeclaredEvents([TRANSFER_SUBSCRIPTION], SWAPS_ONLY_CONFIG)
    with pytest.raises(JournalPrunedError, match="up to 1"):
        make_indexer().recover()
    make_indexer(from_seq=2).apply(messages(make_transfer_block(2, 11)))
    assert collect_transfer_values(store) == [2]

    make_indexer("payments", from_seq=2).recover()
    version = store.version
    make_indexer("payments", from_seq=2).recover()
    assert (
        collect_transfer_values(store, "payments") == [2] and store.version == version
    )


def test_index_command_ingests_declared_events(spark, tmp_path, messages, monkeypatch):
    monkeypatch.setattr("tidebook.cli.standard_views", lambda config: [])
    messages(make_transfer_block(1, 10), make_transfer_block(2, 10)).write.parquet(
        f"{tmp_path}/messages"
    )
    (tmp_path / "events.json").write_text(
        json.dumps([{"table": "transfers", "event": TOKEN_TRANSFER_SIGNATURE}])
    )
    path_args = ["--store", f"{tmp_path}/store", "--messages", f"{tmp_path}/messages"]
    main(["index", *path_args, "--events", f"{tmp_path}/events.json"], spark)
    assert collect_transfer_values(Store(spark, tmp_path / "store")) == [2]
