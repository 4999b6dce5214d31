"""Test that recorded logs decode to their known values and invalid logs get the correct rejection reason."""

from dataclasses import replace
from hashlib import sha3_256

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.support.chain import (
    address,
    make_pool_init_log,
    make_data_message,
    encode_log,
    pool_key,
    make_invalidate_message,
    word,
)
from tests.support.rows import Row, create_input_dfs, collect_rows
from tidebook.config import ZERO_ADDRESS, DEFAULT_CONTRACTS as CONTRACTS
from tidebook.functions.keccak import hash_batch, sponge_hash
from tidebook.functions.pool_keys import pool_id, pool_key_hash, split_config
from tidebook.ingest.backlog import Backlog
from tidebook.ingest.decode import decode
from tidebook.ingest.logs import validate_logs
from tidebook.ingest.pools import resolve_pools, pack_pool_keys
from tidebook.sources.tables import Backup

POOL = pool_key(address(1), address(2), 2**60, 0, CONTRACTS.twamm)
REGISTRATION_LOG = encode_log("extension_registrations", 9, extension=CONTRACTS.twamm)
ORDER_LOG = encode_log(
    "twamm_order_updates",
    1,
    sell_token=POOL.token1,
    buy_token=POOL.token0,
    fee=POOL.fee,
    value=-5,
)

# Packed logs recorded on a public chain, with their expected decoded values.
RECORDED_LOGS = [
    (
        "swaps",
        "0x9995855c00494d039ab6792f18e368e530dff93112f9571ed354b82e74b3b03938d2d7d26c61897be74024a7170b8052743de8b9"
        "000000000000000000b1a2bc2ec50000fffffffffffffffffffffffff86e62730000000000000000000004114007e32b"
        "4000a01a8f32a3986eab505efec98825",
        {
            "locker": "0x9995855c00494d039ab6792f18e368e530dff931",
            "pool_id": "0x12f9571ed354b82e74b3b03938d2d7d26c61897be74024a7170b8052743de8b9",
            "delta0": 50000000000000000,
            "delta1": -126983565,
            "liquidity_after": 4472135213867,
            "sqrt_ratio_after": "12989159145539564760192658383568896",
            "tick_after": -20346843,
        },
    ),
    (
        "swaps",
        "0x85cdb1e5cf646550e25c4d587ef02bcf5a2b7d277d7ee01726b349da3cf2c5af88a965579f3f241693e4c63b19dcbb02ed3c6ff3"
        "0000000000000000000000021f3fe7f3fffffffffffffffffffffffde0881f40000000000000000000009fce1f0d7441"
        "800000004002f419f7d06ec000000168",
        {
            "locker": "0x85cdb1e5cf646550e25c4d587ef02bcf5a2b7d27",
            "pool_id": "0x7d7ee01726b349da3cf2c5af88a965579f3f241693e4c63b19dcbb02ed3c6ff3",
            "delta0": 9114216435,
            "delta1": -9117884608,
            "liquidity_after": 175707633054785,
            "sqrt_ratio_after": "340343709157175265534930593900321046528",
            "tick_after": 360,
        },
    ),
    (
        "swaps",
        "0x85cdb1e5cf646550e25c4d587ef02bcf5a2b7d270e647f6d174aa84c22fddeef0af92262b878ba6f86094e54dbec558c0a53ab79"
        "fffffffffffffffffffffffde0c0180d0000000000000000000000021f6ef97d00000000000000000002ce813a757e1c"
        "800000004002a97abf1a21af00000144",
        {
            "locker": "0x85cdb1e5cf646550e25c4d587ef02bcf5a2b7d27",
            "pool_id": "0x0e647f6d174aa84c22fddeef0af92262b878ba6f86094e54dbec558c0a53ab79",
            "delta0": -9114216435,
            "delta1": 9117301117,
            "liquidity_after": 790004380302876,
            "sqrt_ratio_after": "340337655104615029628450329723475591168",
            "tick_after": 324,
        },
    ),
    (
        "twamm_virtual_order_executions",
        "0x12f9571ed354b82e74b3b03938d2d7d26c61897be74024a7170b8052743de8b9"
        "0000000000ca1c01357e84b027e90000000000000000000000000000",
        {
            "pool_id": "0x12f9571ed354b82e74b3b03938d2d7d26c61897be74024a7170b8052743de8b9",
            "token0_sale_rate": 3728260255814876407785,
            "token1_sale_rate": 0,
        },
    ),
]


def checked(spark, *logs):
    return validate_logs(
        create_input_dfs(spark, stream_messages=[make_data_message(1, 10, *logs)])[
            "stream_messages"
        ],
        CONTRACTS,
    )


def collect_rejection_reasons(spark, route, *messages, stored=()):
    logs_df = Backlog(
        create_input_dfs(spark, stream_messages=messages, pool_keys=stored)
    ).screened_logs([route])
    return [log.reason for log in logs_df.orderBy("seq", "log_position").collect()]


@pytest.mark.parametrize(("route", "data", "fields"), RECORDED_LOGS)
def test_decodes_recorded_logs(spark, route, data, fields):
    events_df = decode(checked(spark, Row(encode_log(route), data=data)), [route])
    assert collect_rows(events_df.select(*fields)) == [fields]


def test_decodes_amounts_up_to_38_digits_and_rejects_overflow(spark):
    in_range = [0, 1, -1, 2**63, -(2**63), 2**64 - 1, -(2**64), 10**38 - 1, 1 - 10**38]
    values = [*in_range, 10**38, -(10**38), 2**127 - 1, -(2**127)]
    logs_df = checked(
        spark,
        *(
            encode_log("swaps", index, delta0=value)
            for index, value in enumerate(values)
        ),
    )
    assert [log.reason for log in logs_df.collect()] == [None] * len(in_range) + [
        "out_of_range"
    ] * 4
    assert [
        event.delta0
        for event in collect_rows(decode(logs_df.where("reason IS NULL"), ["swaps"]))
    ] == in_range


def test_decodes_compact_sqrt_ratio_for_every_exponent(spark):
    cases = [
        (exponent, mantissa)
        for exponent in range(4)
        for mantissa in (0, 1, 2**46, 2**48 - 1, 2**94 - 1)
    ]
    logs_df = checked(
        spark,
        *(
            encode_log("swaps", sqrt_ratio_after=exponent << 94 | mantissa)
            for exponent, mantissa in cases
        ),
    )
    ratios = [event.sqrt_ratio_after for event in decode(logs_df, ["swaps"]).collect()]
    assert ratios == [
        str(mantissa * 2 ** (2 + 32 * exponent)) for exponent, mantissa in cases
    ]


def test_reports_first_applicable_rejection_reason(spark):
    # These logs are intentionally invalid.
    overflow_log = encode_log("swaps", pool_id=word(404), delta0=10**38)
    logs = [
        Row(overflow_log, data=overflow_log.data + "0" * 100_000),
        overflow_log,
        encode_log("swaps", pool_id=word(404)),
    ]
    assert collect_rejection_reasons(
        spark, "swaps", make_data_message(1, 10, *logs)
    ) == ["malformed", "out_of_range", "unknown_pool"]


def test_pool_resolves_from_initialization_onward_even_if_block_is_orphaned(spark):
    swap = encode_log("swaps", 1, pool_id=POOL.pool_id)
    messages = (
        make_data_message(1, 10, swap),
        make_data_message(2, 11, swap, make_pool_init_log(POOL)),
        make_data_message(3, 11, swap),
    )
    assert collect_rejection_reasons(spark, "swaps", *messages) == [
        "unknown_pool",
        None,
        None,
    ]


def test_pool_from_other_core_contract_is_unknown(spark):
    other_core_pool = Row(POOL, core_address=address(0xDEAD))
    swap = encode_log("swaps", pool_id=POOL.pool_id)
    assert collect_rejection_reasons(
        spark, "swaps", make_data_message(1, 10, swap), stored=[other_core_pool]
    ) == ["unknown_pool"]


def test_orders_require_canonical_extension_registration(spark):
    messages = [
        make_data_message(1, 10, REGISTRATION_LOG, ORDER_LOG),
        make_invalidate_message(2, cursor=9),
        make_data_message(3, 10, ORDER_LOG),
        make_data_message(4, 11, ORDER_LOG, REGISTRATION_LOG),
    ]
    assert collect_rejection_reasons(
        spark, "twamm_order_updates", *messages, stored=[POOL]
    ) == ["unknown_pool", "unknown_pool", None]


def test_extension_registered_by_two_cores_raises(spark):
    rows = [
        {"seq": 0, "emitter": core, "extension": CONTRACTS.twamm}
        for core in (CONTRACTS.core, address(0xDEAD))
    ]
    keys_df = create_input_dfs(spark, pool_keys=[POOL])["pool_keys"]
    with pytest.raises(SparkRuntimeException, match="registered by two cores"):
        resolve_pools(
            checked(spark, ORDER_LOG),
            keys_df,
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            CONTRACTS,
        ).collect()


def test_keccak_matches_published_digests():
    digests = hash_batch(pa.array([b"", b"Transfer(address,address,uint256)"]))
    assert [digest.hex() for digest in digests.to_pylist()] == [
        "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
        "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    ]


def test_sponge_hash_with_standard_padding_matches_sha3_at_any_length():
    messages = [(bytes(range(256)) * 2)[:length] for length in range(420)]
    assert sponge_hash(messages, suffix=0x06).to_pylist() == [
        sha3_256(message).digest() for message in messages
    ]


def test_computed_pool_ids_and_key_hashes_match_stored_values(spark, data_root):
    keys_df = Backup(spark, data_root / "sf0.1")["pool_keys"]
    matches_df = keys_df.join(
        pack_pool_keys(keys_df).select("pool_key_hash", "config"), "pool_key_hash"
    ).select(
        col("pool_id") == pool_id(col("token0"), col("token1"), col("config")),
        col("pool_key_hash") == pool_key_hash(col("core_address"), col("pool_id")),
    )
    assert {tuple(row) for row in matches_df.collect()} == {(True, True)}


def test_packed_config_round_trips(spark):
    keys = [
        pool_key(ZERO_ADDRESS, address(2), fee, 2**32 - 1, address(2**160 - 1))
        for fee in (0, 2**63, 2**64 - 1)
    ]
    unpacked_df = pack_pool_keys(
        create_input_dfs(spark, pool_keys=keys)["pool_keys"]
    ).select(*split_config("config"))
    assert collect_rows(unpacked_df) == [
        key.only("extension", "fee", "tick_spacing") for key in keys
    ]


def test_packing_rejects_fee_of_100_percent_or_more(spark):
    with pytest.raises(SparkRuntimeException, match="fee must be"):
        pack_pool_keys(
            create_input_dfs(spark, pool_keys=[Row(POOL, fee=2**64)])["pool_keys"]
        ).collect()


def test_contract_addresses_are_validated_and_lowercased():
    assert replace(CONTRACTS, core="0x" + "AB" * 20).core == "0x" + "ab" * 20
    with pytest.raises(ValueError, match="oracle"):
        replace(CONTRACTS, oracle="0x12")
