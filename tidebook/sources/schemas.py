"""Explicit schemas and primary keys for all tables. Schemas are never inferred from files.

Addresses, hashes, salts and token ids are fixed-width lower-case ``0x`` hex, so lexicographic order
matches numeric order. Amounts are ``decimal(38,0)``; wider integers are stored as decimal strings.
"""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(38,0)"
FEE_TYPE = "decimal(20,0)"
HEX_TYPE = "string"
DECIMAL_STRING_TYPE = "string"
LOGS_TYPE = (
    "array<struct<address:string, topics:array<string>, data:string,"
    " transaction_index:int, log_index:int, transaction_hash:string>>"
)

POOL_KEY = "pool_key_hash"
PAIR_KEY = ("token0", "token1")
POSITION_KEY = (POOL_KEY, "locker", "salt", "lower_bound", "upper_bound")
POSITION_TOKEN_KEY = ("emitter", "token_id")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        grows_by: the incremental column, used for range reads and truncation.
        dated_by: the timestamp column whose UTC date partitions the table. Events use their block's timestamp.
        hashed_by: the key columns hashed into the ``bucket`` partition column when ``dated_by`` is not set.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    grows_by: str | None = None
    dated_by: str | None = None
    hashed_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def partition_column(self) -> str | None:
        if self.dated_by:
            return f"{self.dated_by.removesuffix('_time')}_date"
        return "bucket" if self.hashed_by else None

    def unpartitioned(self) -> TableSpec:
        return TableSpec(self.columns, self.key, self.grows_by)


def _table_spec(
    key: dict[str, str],
    grows_by: str | None = None,
    dated_by: str | None = None,
    hashed_by: tuple[str, ...] = (),
    **columns: str,
) -> TableSpec:
    return TableSpec({**key, **columns}, tuple(key), grows_by, dated_by, hashed_by)


def _hourly_table_spec(key: dict[str, str], **columns: str) -> TableSpec:
    return _table_spec(key, grows_by="hour", dated_by="hour", **columns)


def _pool_table_spec(key: dict[str, str] | None = None, **columns: str) -> TableSpec:
    return _table_spec(
        {POOL_KEY: HEX_TYPE, **(key or {})}, hashed_by=(POOL_KEY,), **columns
    )


EVENT_KEY_COLUMNS = {
    "event_id": "bigint",
    "block_number": "bigint",
    "transaction_index": "int",
    "event_index": "int",
    "transaction_hash": HEX_TYPE,
    "emitter": HEX_TYPE,
}


def _fact_table_spec(**columns: str) -> TableSpec:
    return event_table_spec(columns)


def event_table_spec(columns: dict[str, str]) -> TableSpec:
    return TableSpec(
        {**EVENT_KEY_COLUMNS, **columns},
        ("event_id",),
        grows_by="block_number",
        dated_by="block_time",
    )


_BOUNDS_COLUMNS = {"lower_bound": "int", "upper_bound": "int"}
_ORDER_PERIOD_COLUMNS = {"start_time": "timestamp", "end_time": "timestamp"}
_POOL_HOUR_TOKEN_COLUMNS = {POOL_KEY: HEX_TYPE, "hour": "timestamp", "token": HEX_TYPE}
_PAIR_COLUMNS = {"token0": HEX_TYPE, "token1": HEX_TYPE}
_PAIR_HOUR_COLUMNS = {**_PAIR_COLUMNS, "hour": "timestamp"}

FACT_TABLES = {
    "swaps": _fact_table_spec(
        pool_key_hash=HEX_TYPE,
        locker=HEX_TYPE,
        delta0=AMOUNT_TYPE,
        delta1=AMOUNT_TYPE,
        sqrt_ratio_after=DECIMAL_STRING_TYPE,
        tick_after="int",
        liquidity_after=AMOUNT_TYPE,
    ),
    "pool_initializations": _fact_table_spec(
        pool_key_hash=HEX_TYPE, tick="int", sqrt_ratio=DECIMAL_STRING_TYPE
    ),
    "position_updates": _fact_table_spec(
        pool_key_hash=HEX_TYPE,
        locker=HEX_TYPE,
        salt=HEX_TYPE,
        **_BOUNDS_COLUMNS,
        liquidity_delta=AMOUNT_TYPE,
        delta0=AMOUNT_TYPE,
        delta1=AMOUNT_TYPE,
    ),
    "position_fees_collected": _fact_table_spec(
        pool_key_hash=HEX_TYPE,
        owner=HEX_TYPE,
        salt=HEX_TYPE,
        **_BOUNDS_COLUMNS,
        delta0=AMOUNT_TYPE,
        delta1=AMOUNT_TYPE,
    ),
    "protocol_fees_withdrawn": _fact_table_spec(
        recipient=HEX_TYPE, token=HEX_TYPE, amount=DECIMAL_STRING_TYPE
    ),
    "fees_accumulated": _fact_table_spec(
        pool_key_hash=HEX_TYPE, amount0=AMOUNT_TYPE, amount1=AMOUNT_TYPE
    ),
    "extension_registrations": _fact_table_spec(extension=HEX_TYPE),
    "position_transfers": _fact_table_spec(
        token_id=HEX_TYPE, from_address=HEX_TYPE, to_address=HEX_TYPE
    ),
    "order_transfers": _fact_table_spec(
        token_id=HEX_TYPE, from_address=HEX_TYPE, to_address=HEX_TYPE
    ),
    "oracle_snapshots": _fact_table_spec(
        token=HEX_TYPE,
        snapshot_block_timestamp="bigint",
        snapshot_tick_cumulative="bigint",
        snapshot_seconds_per_liquidity_cumulative=DECIMAL_STRING_TYPE,
    ),
    "twamm_virtual_order_executions": _fact_table_spec(
        pool_key_hash=HEX_TYPE,
        token0_sale_rate=AMOUNT_TYPE,
        token1_sale_rate=AMOUNT_TYPE,
    ),
    "twamm_order_updates": _fact_table_spec(
        pool_key_hash=HEX_TYPE,
        owner=HEX_TYPE,
        salt=HEX_TYPE,
        sale_rate_delta0=AMOUNT_TYPE,
        sale_rate_delta1=AMOUNT_TYPE,
        **_ORDER_PERIOD_COLUMNS,
    ),
    "twamm_proceeds_withdrawals": _fact_table_spec(
        pool_key_hash=HEX_TYPE,
        owner=HEX_TYPE,
        salt=HEX_TYPE,
        amount0=AMOUNT_TYPE,
        amount1=AMOUNT_TYPE,
        **_ORDER_PERIOD_COLUMNS,
    ),
    "incentives_funded": _fact_table_spec(
        owner=HEX_TYPE, token=HEX_TYPE, root=HEX_TYPE, amount_next=AMOUNT_TYPE
    ),
    "incentives_refunded": _fact_table_spec(
        owner=HEX_TYPE, token=HEX_TYPE, root=HEX_TYPE, refund_amount=AMOUNT_TYPE
    ),
    "token_wrapper_deployed": _fact_table_spec(
        token_wrapper=HEX_TYPE,
        underlying_token=HEX_TYPE,
        unlock_time=DECIMAL_STRING_TYPE,
    ),
}

# In `blocks` and `pool_keys`, the message seq is null for rows restored from a backup.
# In `cursor`, seq identifies the message that set the cursor, if known.
METADATA_TABLES = {
    "stream_messages": _table_spec(
        {"seq": "bigint"},
        grows_by="seq",
        msg_type="string",
        production="string",
        cursor_order_key="bigint",
        cursor_unique_key=HEX_TYPE,
        block_number="bigint",
        block_hash=HEX_TYPE,
        block_time="timestamp",
        logs=LOGS_TYPE,
        received_at="timestamp",
    ),
    "pruned_messages": _table_spec({"seq": "bigint"}, grows_by="seq"),
    "blocks": _table_spec(
        {"block_number": "bigint"},
        grows_by="block_number",
        dated_by="block_time",
        block_hash=HEX_TYPE,
        block_time="timestamp",
        inserted_at="timestamp",
        delivered_seq="bigint",
    ),
    "pool_keys": _table_spec(
        {POOL_KEY: HEX_TYPE},
        grows_by="declared_seq",
        core_address=HEX_TYPE,
        pool_id=HEX_TYPE,
        **_PAIR_COLUMNS,
        fee=FEE_TYPE,
        tick_spacing="bigint",
        extension=HEX_TYPE,
        declared_seq="bigint",
    ),
    "mev_resist_pool_keys": _table_spec(
        {POOL_KEY: HEX_TYPE}, grows_by="declared_seq", declared_seq="bigint"
    ),
    "quarantine": _table_spec(
        {"seq": "bigint", "log_position": "int"},
        grows_by="seq",
        block_number="bigint",
        route="string",
        reason="string",
        data="string",
    ),
    "cursor": _table_spec(
        {"order_key": "bigint"},
        unique_key=HEX_TYPE,
        last_updated="timestamp",
        seq="bigint",
    ),
}

ROLLUP_TABLES = {
    "hourly_volume_by_token": _hourly_table_spec(
        _POOL_HOUR_TOKEN_COLUMNS,
        volume=AMOUNT_TYPE,
        fees=AMOUNT_TYPE,
        swap_count="bigint",
    ),
    "hourly_revenue_by_token": _hourly_table_spec(
        _POOL_HOUR_TOKEN_COLUMNS, revenue=AMOUNT_TYPE
    ),
    "hourly_tvl_delta_by_token": _hourly_table_spec(
        _POOL_HOUR_TOKEN_COLUMNS, delta=AMOUNT_TYPE
    ),
    "hourly_price_data": _hourly_table_spec(
        _PAIR_HOUR_COLUMNS,
        k_volume=DECIMAL_STRING_TYPE,
        total=DECIMAL_STRING_TYPE,
        swap_count="bigint",
        price="double",
    ),
}

OPERATIONAL_SNAPSHOTS = {
    "pool_states": _pool_table_spec(
        sqrt_ratio=DECIMAL_STRING_TYPE,
        tick="int",
        liquidity=AMOUNT_TYPE,
        last_event_id="bigint",
        last_liquidity_update_event_id="bigint",
    ),
    "twamm_pool_states": _pool_table_spec(
        token0_sale_rate=AMOUNT_TYPE,
        token1_sale_rate=AMOUNT_TYPE,
        last_virtual_execution_time="timestamp",
        last_event_id="bigint",
    ),
    "twamm_future_sale_rate_deltas": _pool_table_spec(
        {"change_time": "timestamp"},
        net_sale_rate_delta0=AMOUNT_TYPE,
        net_sale_rate_delta1=AMOUNT_TYPE,
    ),
    "oracle_pool_states": _pool_table_spec(last_snapshot_block_timestamp="bigint"),
}

ANALYTICAL_SNAPSHOTS = {
    "last_24h_pool_stats": _table_spec(
        {POOL_KEY: HEX_TYPE},
        volume0_24h=AMOUNT_TYPE,
        volume1_24h=AMOUNT_TYPE,
        fees0_24h=AMOUNT_TYPE,
        fees1_24h=AMOUNT_TYPE,
        tvl0_total=AMOUNT_TYPE,
        tvl1_total=AMOUNT_TYPE,
        tvl0_delta_24h=AMOUNT_TYPE,
        tvl1_delta_24h=AMOUNT_TYPE,
    ),
    "realized_volatility": _table_spec(
        _PAIR_COLUMNS,
        realized_volatility="double",
        observation_count="bigint",
        volatility_in_ticks="int",
    ),
    "market_depth": _pool_table_spec(
        {"depth_level": "int"},
        depth_percent="double",
        depth0="double",
        depth1="double",
        has_reference_price="boolean",
    ),
}

# State that lets the periodic refresh update reference prices and TVL incrementally, without rescanning old hours.
REFERENCE_PRICE_TABLES = {
    "priced_pair_hours": _table_spec(_PAIR_HOUR_COLUMNS, grows_by="hour"),
    "pair_reference_ticks": _table_spec(
        _PAIR_COLUMNS,
        hashed_by=PAIR_KEY,
        last_swap_time="timestamp",
        reference_tick="int",
    ),
}
TVL_TOTAL_TABLES = {
    "tvl_totals": _pool_table_spec({"token": HEX_TYPE}, delta=AMOUNT_TYPE)
}

_OWNERS_SPEC = _table_spec(
    {"emitter": HEX_TYPE, "token_id": HEX_TYPE},
    hashed_by=POSITION_TOKEN_KEY,
    holder=HEX_TYPE,
    last_event_id="bigint",
    transfer_count="bigint",
)

# Output and state tables of the streaming jobs.
LIVE_TABLES = {
    "tick_liquidity": _table_spec(
        {POOL_KEY: HEX_TYPE, "tick": "int"},
        hashed_by=(POOL_KEY, "tick"),
        net_liquidity_delta_diff=AMOUNT_TYPE,
        total_liquidity_on_tick=AMOUNT_TYPE,
    ),
    "live_hourly_volume": ROLLUP_TABLES["hourly_volume_by_token"],
    "position_owners": _OWNERS_SPEC,
    "burned_positions": _OWNERS_SPEC,
    **{
        f"swaps_waiting_for_{job}": FACT_TABLES["swaps"].unpartitioned()
        for job in ("hourly_prices", "locker_sessions")
    },
    "swaps_waiting_for_price_alerts": _table_spec(
        {"event_id": "bigint"},
        block_number="bigint",
        pool_key_hash=HEX_TYPE,
        tick_after="int",
    ),
    "block_pair_deltas": _table_spec(
        {**_PAIR_COLUMNS, "block_number": "bigint", "batch_id": "bigint"},
        grows_by="hour",
        dated_by="hour",
        hour="timestamp",
        delta0=AMOUNT_TYPE,
        delta1=AMOUNT_TYPE,
        swap_count="bigint",
    ),
    "live_pool_states": _pool_table_spec(
        sqrt_ratio=DECIMAL_STRING_TYPE,
        tick="int",
        liquidity=AMOUNT_TYPE,
        last_event_id="bigint",
    ),
    "pool_state_events": _pool_table_spec(
        {"event_id": "bigint"},
        kind="string",
        sqrt_ratio=DECIMAL_STRING_TYPE,
        tick="int",
        liquidity=AMOUNT_TYPE,
        **_BOUNDS_COLUMNS,
    ),
    "price_alerts": _table_spec(
        {POOL_KEY: HEX_TYPE, "period_start": "timestamp"},
        dated_by="period_start",
        low_tick="int",
        high_tick="int",
        net_ticks="bigint",
        swap_count="bigint",
    ),
    "locker_session_pools": _table_spec(
        {"locker": HEX_TYPE, "session_start": "timestamp", POOL_KEY: HEX_TYPE},
        grows_by="session_end",
        session_end="timestamp",
        swap_count="bigint",
    ),
    "locker_sessions": _table_spec(
        {"locker": HEX_TYPE, "session_start": "timestamp"},
        grows_by="session_end",
        session_end="timestamp",
        swap_count="bigint",
        pool_count="bigint",
    ),
}

# `chain_revision` counts chain changes. A batch logs the revision it produced; a refresh logs the one it read.
RUN_LOG_TABLES = {
    "run_log": _table_spec(
        {"step": "string", "number": "bigint"},
        chain_revision="bigint",
        finished_at="timestamp",
        duration_ms="bigint",
        error="string",
        since="timestamp",
        messages="bigint",
        routed_logs="bigint",
        events_added="bigint",
        logs_rejected="bigint",
        blocks_deleted="bigint",
        lag_ms="bigint",
        first_seq="bigint",
        last_seq="bigint",
        queued_ms="bigint",
        trigger_ms="bigint",
    ),
    "delivery_log": _table_spec(
        {"seq": "bigint"},
        block_number="bigint",
        block_time="timestamp",
        routed_logs="bigint",
        chain_revision="bigint",
    ),
}

INCENTIVE_DROP_TABLES = {
    "drop_claims": _table_spec(
        {"account": HEX_TYPE},
        claim_index="bigint",
        amount=AMOUNT_TYPE,
        leaf=HEX_TYPE,
        proof="array<string>",
        root=HEX_TYPE,
    ),
    "drop_funding": _table_spec(
        {"root": HEX_TYPE}, total=AMOUNT_TYPE, claim_count="bigint"
    ),
}

# Maps each input of the operational snapshots to the table that retains the historical rows still needed from it.
SETTLED_TABLE_NAMES = {
    name: f"settled_{name}"
    for name in (
        "blocks",
        "swaps",
        "pool_initializations",
        "position_updates",
        "twamm_virtual_order_executions",
        "twamm_order_updates",
        "oracle_snapshots",
    )
}

TABLES = {
    **FACT_TABLES,
    **METADATA_TABLES,
    **ROLLUP_TABLES,
    **OPERATIONAL_SNAPSHOTS,
    **ANALYTICAL_SNAPSHOTS,
    **LIVE_TABLES,
}
TABLES |= (
    REFERENCE_PRICE_TABLES | TVL_TOTAL_TABLES | RUN_LOG_TABLES | INCENTIVE_DROP_TABLES
)
TABLES |= {
    table: TABLES[name].unpartitioned() for name, table in SETTLED_TABLE_NAMES.items()
}

# Tables whose rows are deleted when their blocks are orphaned.
CHAIN_TABLES = ("blocks", *FACT_TABLES)

# Additional files in a database dump: a cursor log, two fact tables, and five more fact tables merged into one.
MERGED_FACTS = (
    "extension_registrations",
    "order_transfers",
    "incentives_funded",
    "incentives_refunded",
    "token_wrapper_deployed",
)
DUMP_TABLES = {
    "backup_cursor": TABLES["cursor"],
    "backup_protocol_fees_withdrawn": FACT_TABLES["protocol_fees_withdrawn"],
    "backup_twamm_proceeds_withdrawals": FACT_TABLES["twamm_proceeds_withdrawals"],
    "backup_other_events": _fact_table_spec(
        route="string",
        **{
            column: data_type
            for name in MERGED_FACTS
            for column, data_type in FACT_TABLES[name].columns.items()
        },
    ),
}

# Fact tables included in every backup.
BACKUP_FACTS = (
    "swaps",
    "pool_initializations",
    "position_updates",
    "position_fees_collected",
    "fees_accumulated",
    "position_transfers",
    "twamm_order_updates",
    "twamm_virtual_order_executions",
    "oracle_snapshots",
)
