"""Expected results of the raw message queries and store jobs, derived by replaying messages one at a time."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import pairwise

import pyarrow as pa

from tests.support import expected_reports as reports
from tests.support.chain import (
    LAYOUTS,
    ReplayResult,
    pack_config,
    cut_of,
    is_data_message,
    pool_key,
    replay,
    unpack_config,
)
from tests.support.expected_reports import DAY, HOUR, run_reference_sql
from tests.support.rows import Row, RowTables, group
from tidebook.config import ZERO_ADDRESS, DEFAULT_CONTRACTS as CONTRACTS
from tidebook.functions.keccak import hash_batch
from tidebook.sources.schemas import MERGED_FACTS, ROLLUP_TABLES

_ORDER_ROUTES = ("twamm_order_updates", "twamm_proceeds_withdrawals")
_BOUNDS = ("lower_bound", "upper_bound")
_SUMMARY_COLUMNS = ("volume0_24h", "volume1_24h", "tvl0_total", "tvl1_total")


def _replay_stream(tables: RowTables) -> ReplayResult:
    return replay({"pool_keys": tables["pool_keys"]}, tables["stream_messages"])


def _get_synced_tables(tables: RowTables) -> RowTables:
    return replay(tables, tables["stream_messages"]).tables


def _index_by_pool(rows: list[Row]) -> dict[str, Row]:
    return defaultdict(Row, {row.pool_key_hash: row for row in rows})


def _with_pool_key_columns(
    rows: list[Row],
    tables: RowTables,
    names: tuple[str, ...] = ("core_address", "pool_id"),
) -> list[Row]:
    keys = _index_by_pool(tables["pool_keys"])
    return [
        keys[row.pool_key_hash].only(
            *names, **row.only(*(row.keys() - {"pool_key_hash"}))
        )
        for row in rows
    ]


def _live(tables: RowTables, routes: str, columns: str) -> list[Row]:
    return [
        event.only("event_id", *columns.split())
        for event in _replay_stream(tables).live_events(*routes.split())
    ]


def log_route(tables: RowTables) -> list[Row]:
    def get_first_topic(log: Row) -> str | None:
        return log.topics[0].lower() if log.topics and log.topics[0] else None

    columns = ("seq", "log_position", "block_number", "emitter", "route")
    return [
        log.only(*columns, topic0=get_first_topic(log))
        for log in _replay_stream(tables).logs
    ]


def log_quarantine(tables: RowTables) -> list[Row]:
    columns = ("seq", "log_position", "block_number", "route", "reason", "data")
    return [log.only(*columns) for log in _replay_stream(tables).logs if log.reason]


def event_changelog(tables: RowTables) -> list[Row]:
    return [
        event.only(
            "event_id",
            "route",
            "transaction_hash",
            seq=seq,
            sign=sign,
            delivered_seq=event.seq,
        )
        for event in _replay_stream(tables).events()
        for seq, sign in ((event.seq, 1), (event.orphaned_by_seq, -1))
        if seq is not None
    ]


def ingest_metrics(tables: RowTables) -> list[Row]:
    stream = _replay_stream(tables)
    rows = []
    was_head = False
    routed_counts = Counter(log.seq for log in stream.logs if log.route)
    deleted_counts = Counter(delivery.orphaned_by_seq for delivery in stream.deliveries)
    for message in (
        message for message in stream.messages if message.msg_type == "data"
    ):
        is_head = message.get("production") == "live"
        received_at = message.get("received_at")
        if is_data_message(message):
            row = message.only(
                "seq",
                "block_number",
                is_head=is_head,
                full_analytical_refresh=is_head and not was_head,
            )
            row.update(
                events_processed=routed_counts[message.seq],
                blocks_deleted=deleted_counts[message.seq],
            )
            needs_head_refresh = is_head and (row.events_processed > 0 or not was_head)
            row["refresh_operational"] = row.blocks_deleted > 0 or needs_head_refresh
            rows.append(
                Row(
                    row,
                    lag_ms=received_at
                    and math.floor((received_at - message.block_time) * 1000),
                )
            )
        was_head = is_head
    return rows


def orphaned_transactions(tables: RowTables) -> list[Row]:
    rows = []
    routed_logs = [
        log for log in _replay_stream(tables).logs if log.route and log.transaction_hash
    ]
    for transaction_hash, logs in group(routed_logs, "transaction_hash").items():
        if orphaned := [log for log in logs if not log.live]:
            first_block = orphaned[0].block_number
            final_block = min(
                (log.block_number for log in logs if log.live), default=None
            )
            row = Row(
                transaction_hash=transaction_hash,
                orphaned_deliveries=len({log.seq for log in orphaned}),
            )
            outcome = {None: "dropped", first_block: "same_height"}.get(
                final_block, "moved"
            )
            rows.append(
                Row(
                    row,
                    first_block_number=first_block,
                    final_block_number=final_block,
                    fate=outcome,
                )
            )
    return rows


def reorg_depths(tables: RowTables) -> list[Row]:
    stream, rows = _replay_stream(tables), []
    orphans_by_seq = group(stream.deliveries, "orphaned_by_seq")
    for message in stream.messages:
        if orphaned := orphans_by_seq[message.seq]:
            row = Row(
                seq=message.seq,
                announced=message.msg_type == "invalidate",
                cut=cut_of(message),
            )
            rows.append(
                Row(
                    row,
                    depth=orphaned[-1].block_number - row.cut + 1,
                    blocks_orphaned=len(orphaned),
                )
            )
    return rows


def stream_stalls(tables: RowTables) -> list[Row]:
    rows, prev_received_at, heartbeats = [], None, 0
    for message in _replay_stream(tables).messages:
        heartbeats += message.msg_type == "heartbeat"
        if (
            is_data_message(message)
            and (received_at := message.get("received_at")) is not None
        ):
            if prev_received_at is not None and received_at - prev_received_at > 600:
                stall = Row(
                    waited_from=prev_received_at,
                    waited_until=received_at,
                    seconds=float(received_at - prev_received_at),
                )
                rows.append(Row(stall, seq=message.seq, heartbeats=heartbeats))
            prev_received_at, heartbeats = received_at, 0
    return rows


def pool_keys_upsert(tables: RowTables) -> list[Row]:
    columns = (
        "core_address",
        "pool_id",
        "token0",
        "token1",
        "fee",
        "tick_spacing",
        "extension",
        "is_new",
    )
    keys = _replay_stream(tables).tables["pool_keys"]
    return [
        key.only(*columns, mev_resist=key.extension == CONTRACTS.mev_resist)
        for key in keys
    ]


def pool_key_hashes(tables: RowTables) -> list[Row]:
    stream = _replay_stream(tables)
    known_pool_ids = {
        key.pool_id
        for key in stream.tables["pool_keys"]
        if key.core_address == CONTRACTS.core
    }
    referenced_keys = {
        (*sorted([log.sell_token, log.buy_token]), log.fee, 0, log.emitter)
        for log in stream.logs
        if "sell_token" in log
    }
    return [
        key.only(
            "token0",
            "token1",
            "pool_id",
            "pool_key_hash",
            config=pack_config(key),
            known=key.pool_id in known_pool_ids,
        )
        for key in (pool_key(*parts) for parts in referenced_keys)
    ]


def decode_swaps(tables: RowTables) -> list[Row]:
    columns = "block_time locker pool_id token0 token1 delta0 delta1 liquidity_after sqrt_ratio_after tick_after"
    return _live(tables, "swaps", columns)


def decode_pool_initializations(tables: RowTables) -> list[Row]:
    rows = _live(
        tables, "pool_initializations", "pool_id token0 token1 tick sqrt_ratio config"
    )
    for row in rows:
        row.update(
            unpack_config(row.pop("config")), price=int(row.sqrt_ratio) ** 2 / 2**256
        )
    return rows


def decode_position_updates(tables: RowTables) -> list[Row]:
    return _live(
        tables,
        "position_updates",
        "locker pool_id salt lower_bound upper_bound liquidity_delta delta0 delta1",
    )


def decode_pool_fees(tables: RowTables) -> list[Row]:
    rows = []
    for event in _replay_stream(tables).live_events(
        "position_fees_collected", "fees_accumulated"
    ):
        amounts = {
            f"amount{side}": event.get(f"delta{side}", event.get(f"amount{side}"))
            for side in (0, 1)
        }
        rows.append(
            event.only(
                "event_id", "route", "pool_id", "owner", "salt", *_BOUNDS, **amounts
            )
        )
    return rows


def decode_twamm_orders(tables: RowTables) -> list[Row]:
    columns = "event_id route core_address pool_id owner salt token0 token1 start_time end_time".split()
    orders = _replay_stream(tables).live_events(*_ORDER_ROUTES)
    return [
        order.only(*columns, value0=order.amount0, value1=order.amount1)
        for order in orders
    ]


def decode_twamm_executions(tables: RowTables) -> list[Row]:
    columns = "block_time core_address pool_id token0 token1 token0_sale_rate token1_sale_rate"
    return _live(tables, "twamm_virtual_order_executions", columns)


def decode_oracle_snapshots(tables: RowTables) -> list[Row]:
    return _live(tables, "oracle_snapshots", " ".join(LAYOUTS["oracle_snapshots"]))


def decode_token_transfers(tables: RowTables) -> list[Row]:
    return _live(
        tables,
        "position_transfers order_transfers",
        "route token_id from_address to_address",
    )


def decode_incentives(tables: RowTables) -> list[Row]:
    rows, key_columns = [], ("owner", "token", "root")
    for events in group(
        _replay_stream(tables).live_events("incentives_funded", "incentives_refunded"),
        *key_columns,
    ).values():
        funded, refunded = None, 0
        for event in events:
            funded = event.get("amount_next", funded)
            refunded = refunded + event.get("refund_amount", 0)
            amount = event.get("refund_amount", funded)
            rows.append(
                event.only(
                    "event_id",
                    "route",
                    *key_columns,
                    amount=amount,
                    funded=funded,
                    refunded=refunded,
                )
            )
    return rows


def decode_admin_events(tables: RowTables) -> list[Row]:
    fields = {
        "protocol_fees_withdrawn": ("recipient", "token", "amount"),
        "token_wrapper_deployed": ("token_wrapper", "underlying_token", "unlock_time"),
        "extension_registrations": ("extension", None, None),
    }
    return [
        event.only(
            "event_id",
            "route",
            **dict(
                zip(("subject", "token", "value"), map(event.get, fields[event.route]))
            ),
        )
        for event in _replay_stream(tables).live_events(*fields)
    ]


def twamm_order_accounts(tables: RowTables) -> list[Row]:
    stream = _replay_stream(tables)
    key_columns = (
        "owner",
        "salt",
        "sell_token",
        "buy_token",
        "fee",
        "start_time",
        "end_time",
    )
    holders = {
        (event.emitter, event.token_id): event.to_address
        for event in stream.live_events("order_transfers")
    }
    rows = []
    for events in group(stream.live_events(*_ORDER_ROUTES), *key_columns).values():
        updates, withdrawals = (
            [event for event in events if event.route == route]
            for route in _ORDER_ROUTES
        )
        row = events[0].only(
            *key_columns,
            sale_rate=sum(e.value for e in updates),
            proceeds=sum(e.value for e in withdrawals),
        )
        row["last_withdrawal_time"] = (
            withdrawals[-1].block_time if withdrawals else None
        )
        rows.append(Row(row, holder=holders.get((row.owner, row.salt), row.owner)))
    return rows


def _tick_sums(
    signed_updates: list[tuple[int, Row]], pool_column: str, net_column: str, total: str
) -> list[Row]:
    sums = defaultdict(lambda: [0, 0])
    for sign, update in signed_updates:
        for bound, direction in zip(_BOUNDS, (1, -1)):
            sums[update[pool_column], update[bound]][0] += (
                sign * direction * update.liquidity_delta
            )
            sums[update[pool_column], update[bound]][1] += sign * update.liquidity_delta
    return [
        Row(zip((pool_column, "tick", net_column, total), (*key, *values)))
        for key, values in sums.items()
        if any(values)
    ]


def tick_table(tables: RowTables) -> list[Row]:
    updates = [(1, update) for update in tables["position_updates"]]
    return _tick_sums(
        updates, "pool_key_hash", "net_liquidity_delta_diff", "total_liquidity_on_tick"
    )


def tick_liquidity_amendments(tables: RowTables) -> list[Row]:
    updates = sorted(
        _replay_stream(tables).events("position_updates"),
        key=lambda event: (event.seq, event.transaction_index),
    )
    changes = []
    for versions in group(updates, "transaction_hash", "log_index").values():
        for old, new in pairwise(versions):
            changes += [(-1, old), (1, new)]
    return _tick_sums(changes, "pool_id", "net_change", "total_change")


def maintain_tick_liquidity(tables: RowTables) -> list[Row]:
    synced_tables = _get_synced_tables(tables)
    return _with_pool_key_columns(tick_table(synced_tables), synced_tables)


def stream_hourly_volume(tables: RowTables) -> list[Row]:
    replayed_tables = _replay_stream(tables).tables
    return _with_pool_key_columns(
        reports.hourly_volume_by_token(replayed_tables), replayed_tables, ("pool_id",)
    )


def stream_position_owners(tables: RowTables) -> list[Row]:
    transfers = sorted(
        _get_synced_tables(tables)["position_transfers"],
        key=lambda transfer: transfer.event_id,
    )
    return [
        Row(
            emitter=emitter,
            token_id=token_id,
            holder=token_transfers[-1].to_address,
            last_event_id=token_transfers[-1].event_id,
            transfer_count=len(token_transfers),
        )
        for (emitter, token_id), token_transfers in group(
            transfers, "emitter", "token_id"
        ).items()
        if token_transfers[-1].to_address != ZERO_ADDRESS
    ]


def stream_hourly_prices(tables: RowTables) -> list[Row]:
    return reports.hourly_price_data(tables)


def stream_pool_states(tables: RowTables) -> list[Row]:
    columns = ("pool_key_hash", "sqrt_ratio", "tick", "liquidity", "last_event_id")
    return [
        state.only(*columns)
        for state in run_reference_sql("pool_states", tables)
        if state.last_event_id is not None
    ]


def run_indexer(tables: RowTables) -> list[Row]:
    synced_tables = _get_synced_tables(tables)
    stats = _index_by_pool(reports.last_24h_pool_stats(synced_tables))
    rows = [
        state.only(
            "pool_key_hash",
            "tick",
            "liquidity",
            "last_event_id",
            **stats[state.pool_key_hash].only(*_SUMMARY_COLUMNS),
        )
        for state in run_reference_sql("pool_states", synced_tables)
    ]
    return _with_pool_key_columns(rows, synced_tables)


def index_log_stream(tables: RowTables) -> list[Row]:
    columns = "route block_number block_time transaction_index event_index transaction_hash emitter pool_id"
    return _live(tables, " ".join(LAYOUTS), columns)


def resume_after_stop(tables: RowTables) -> list[Row]:
    stream = _replay_stream(tables)
    counts = Counter(event.block_number for event in stream.live_events())
    return [
        block.only(
            "block_number",
            "block_hash",
            "block_time",
            event_count=counts[block.block_number],
            final_cursor=stream.cursor,
        )
        for block in stream.tables["blocks"]
    ]


def sync_from_backup(tables: RowTables) -> list[Row]:
    synced_tables = _get_synced_tables(tables)
    rows = []
    day_by_block = {
        block.block_number: block.block_time // DAY for block in synced_tables["blocks"]
    }
    for name in ("blocks", *LAYOUTS):
        for day, day_rows in group(
            synced_tables[name], lambda row: day_by_block[row.block_number]
        ).items():
            ids = [
                row.block_number if name == "blocks" else row.event_id
                for row in day_rows
            ]
            rows.append(
                Row(
                    table_name=name,
                    day=day,
                    row_count=len(ids),
                    first_id=min(ids),
                    last_id=max(ids),
                )
            )
    return rows


def startup_recovery(tables: RowTables) -> list[Row]:
    deliveries = _replay_stream(tables).deliveries
    cutoff_block = deliveries[0].block_number if deliveries else math.inf
    retained_tables = {
        name: [row for row in rows if (row.get("block_number") or 0) < cutoff_block]
        for name, rows in tables.items()
    }
    pending_events = [
        row
        for name in LAYOUTS
        for row in tables.get(name, [])
        if row.block_number >= cutoff_block
    ]
    deleted_counts = Counter(row.get("pool_key_hash") for row in pending_events)
    tick_counts = Counter(
        row.pool_key_hash
        for row in run_reference_sql("tick_liquidity", retained_tables)
    )
    return [
        state.only(
            "pool_key_hash",
            "tick",
            "liquidity",
            deleted_events=deleted_counts[pool],
            tick_count=tick_counts[pool],
        )
        for pool, state in _index_by_pool(
            run_reference_sql("pool_states", retained_tables)
        ).items()
    ]


def refresh_operational_views(tables: RowTables) -> list[Row]:
    twamm_states = _index_by_pool(run_reference_sql("twamm_pool_states", tables))
    oracle_states = _index_by_pool(run_reference_sql("oracle_pool_states", tables))
    changes = group(
        run_reference_sql("future_sale_rate_deltas", tables), "pool_key_hash"
    )
    rows = []
    for pool, state in _index_by_pool(run_reference_sql("pool_states", tables)).items():
        change_times = [change.change_time for change in changes[pool]]
        row = state.only(
            "pool_key_hash", "sqrt_ratio", "tick", "liquidity", "last_event_id"
        )
        row.update(
            twamm_states[pool].only(
                "token0_sale_rate", "token1_sale_rate", "last_virtual_execution_time"
            )
        )
        row.update(oracle_states[pool].only("last_snapshot_block_timestamp"))
        rows.append(
            Row(
                row,
                future_delta_count=len(change_times),
                next_delta_time=min(change_times, default=None),
            )
        )
    return rows


def refresh_analytical_full(tables: RowTables) -> list[Row]:
    stats = _index_by_pool(reports.last_24h_pool_stats(tables))
    revenue = group(reports.hourly_revenue_by_token(tables), "pool_key_hash", "token")
    hour_counts = Counter(
        (row.token0, row.token1) for row in reports.hourly_price_data(tables)
    )
    volatility = {
        (row.token0, row.token1): row.realized_volatility
        for row in reports.realized_volatility(tables)
    }
    level_counts = Counter(row.pool_key_hash for row in reports.market_depth(tables))
    rows = []
    for pool, key in _index_by_pool(tables["pool_keys"]).items():
        row, pair = stats[pool].only("pool_key_hash", *_SUMMARY_COLUMNS), (
            key.token0,
            key.token1,
        )
        row.update(
            {
                f"revenue{side}": sum(
                    record.revenue for record in revenue[pool, pair[side]]
                )
                for side in (0, 1)
            }
        )
        rows.append(
            Row(
                row,
                price_hours=hour_counts[pair],
                realized_volatility=volatility.get(pair),
                depth_levels=level_counts[pool],
            )
        )
    return rows


def refresh_analytical_since(tables: RowTables) -> list[Row]:
    first_hour = (reports.now(tables) - DAY) // HOUR * HOUR
    rollups = {
        "volume": (
            reports.hourly_volume_by_token,
            "pool_key_hash",
            "token",
            "volume",
            "fees",
        ),
        "revenue": (
            reports.hourly_revenue_by_token,
            "pool_key_hash",
            "token",
            "revenue",
            None,
        ),
        "tvl": (
            reports.hourly_tvl_delta_by_token,
            "pool_key_hash",
            "token",
            "delta",
            None,
        ),
        "price": (reports.hourly_price_data, "token0", "token1", "k_volume", "total"),
    }
    rows = []
    for name, (rollup, *columns) in rollups.items():
        for row in rollup(tables):
            string_values = dict(
                zip(
                    ("subject", "token", "value1", "value2"),
                    (column and str(row[column]) for column in columns),
                )
            )
            rows.append(
                row.only(
                    "hour",
                    "swap_count",
                    rollup_name=name,
                    refreshed=row.hour >= first_hour,
                    **string_values,
                )
            )
    return rows


def rollup_upsert_after_reorg(tables: RowTables) -> list[Row]:
    synced_tables = _get_synced_tables(tables)
    key_columns = ("pool_key_hash", "hour", "token")
    first_hour = min(
        (
            delivery.block_time // HOUR * HOUR
            for delivery in _replay_stream(tables).deliveries
        ),
        default=math.inf,
    )
    rows_by_key = {
        key: Row(row, state="kept" if row.hour < first_hour else "stale")
        for key, (row,) in group(
            reports.hourly_volume_by_token(tables), *key_columns
        ).items()
    }
    for key, (row,) in group(
        reports.hourly_volume_by_token(synced_tables), *key_columns
    ).items():
        if row.hour >= first_hour:
            rows_by_key[key] = Row(
                row, state="replaced" if key in rows_by_key else "inserted"
            )
    return _with_pool_key_columns(list(rows_by_key.values()), synced_tables)


def repair_rollups_after_sync(tables: RowTables) -> list[Row]:
    synced_tables = _get_synced_tables(tables)
    counts = defaultdict(Counter)
    for name, spec in ROLLUP_TABLES.items():
        stored, expected = (
            dict(group(getattr(reports, name)(source), *spec.key))
            for source in (tables, synced_tables)
        )
        for key, (row,) in (stored | expected).items():
            if key in stored and key in expected:
                status = "intact_rows" if stored[key] == expected[key] else "wrong_rows"
            else:
                status = "stale_rows" if key in stored else "missing_rows"
            counts[name, row.hour // DAY][status] += 1
    zero_counts = dict.fromkeys(
        ("intact_rows", "missing_rows", "stale_rows", "wrong_rows"), 0
    )
    return [
        Row(zero_counts | dict(status_counts), rollup_name=name, day=day)
        for (name, day), status_counts in counts.items()
    ]


def warehouse_pool_states(tables: RowTables) -> list[Row]:
    return run_reference_sql("pool_states", _get_synced_tables(tables))


def get_full_dump(tables: RowTables) -> RowTables:
    """Return the stored tables and the other seven fact tables, excluding blocks after the backup cursor."""
    other_facts = {
        name: [row for row in tables["backup_other_events"] if row.route == name]
        for name in MERGED_FACTS
    }
    renamed_facts = {
        name: tables[f"backup_{name}"]
        for name in ("protocol_fees_withdrawn", "twamm_proceeds_withdrawals")
    }
    return _truncate_to_cursor(
        tables | other_facts | renamed_facts,
        max((row.order_key for row in tables["backup_cursor"]), default=None),
    )


def _truncate_to_cursor(tables: RowTables, cursor: int | None) -> RowTables:
    last_block = math.inf if cursor is None else cursor
    return tables | {
        name: [row for row in tables[name] if row.block_number <= last_block]
        for name in ("blocks", *LAYOUTS)
    }


def _export_after_messages(
    tables: RowTables, messages: list[Row]
) -> tuple[RowTables, int | None, str | None]:
    """Return the tables and cursor that a node exports after processing the given messages."""
    stream = replay(get_full_dump(tables), messages)
    cursors = [
        (None, None),
        *sorted((row.order_key, row.unique_key) for row in tables["backup_cursor"]),
    ]
    for message in stream.messages:
        if cut_of(message) is not None and message.get("cursor_order_key") is not None:
            cursors.append((message.cursor_order_key, message.get("cursor_unique_key")))
    return _truncate_to_cursor(stream.tables, cursors[-1][0]), *cursors[-1]


def _ids(tables: RowTables, name: str) -> list[int]:
    return [
        row.block_number if name == "blocks" else row.event_id
        for row in tables[name]
        if "keys" not in name
    ]


def export_backup(tables: RowTables) -> list[Row]:
    exported, order_key, unique_key = _export_after_messages(
        tables, tables["stream_messages"]
    )
    exported["mev_resist_pool_keys"] = [
        key for key in exported["pool_keys"] if key.extension == CONTRACTS.mev_resist
    ]
    cursor = Row(
        cursor_order_key=order_key, cursor_unique_key=unique_key and unique_key.lower()
    )
    rows = []
    for name, table_rows in exported.items():
        ids = _ids(exported, name)
        id_stats = dict(
            first_id=min(ids, default=None),
            last_id=max(ids, default=None),
            id_sum=sum(ids) if ids else None,
        )
        rows.append(Row(cursor, table_name=name, row_count=len(table_rows), **id_stats))
    return rows


def _messages_through_first_head(
    tables: RowTables, counts=lambda message: True
) -> list[Row]:
    head_messages = [
        message
        for message in _replay_stream(tables).deliveries
        if message.production == "live" and counts(message)
    ]
    return [
        message
        for message in tables["stream_messages"]
        if head_messages and message.seq <= head_messages[0].seq
    ]


def start_from_export(tables: RowTables) -> list[Row]:
    initial_messages = _messages_through_first_head(
        tables, lambda message: message.cursor_order_key == message.block_number
    )
    exported, start_cursor, _ = _export_after_messages(tables, initial_messages)
    cursors = Row(
        start_cursor=start_cursor,
        final_cursor=_export_after_messages(tables, tables["stream_messages"])[1],
    )
    remaining_messages = [
        message
        for message in tables["stream_messages"]
        if message.seq not in {m.seq for m in initial_messages}
    ]
    cutoff_block = min({*map(cut_of, remaining_messages), math.inf} - {None})
    synced_tables = _get_synced_tables(get_full_dump(tables))
    return [
        Row(
            cursors,
            table_name=name,
            restored=len(exported[name]),
            dropped=sum(row.block_number >= cutoff_block for row in exported[name]),
            added=sum(row.block_number >= cutoff_block for row in synced_tables[name]),
            id_sum=sum(_ids(synced_tables, name)) if synced_tables[name] else None,
        )
        for name in ("blocks", *LAYOUTS)
    ]


def refresh_while_indexing(tables: RowTables) -> list[Row]:
    initial_messages = _messages_through_first_head(tables)
    rows = []
    for refresh, messages in (
        {"final": tables["stream_messages"]}
        | ({"head": initial_messages} if initial_messages else {})
    ).items():
        snapshot = replay(tables, messages).tables
        rollups = reports.hourly_volume_by_token(
            snapshot
        ) + reports.hourly_revenue_by_token(snapshot)
        rollups += [
            Row(row, tvl=row.delta)
            for row in reports.hourly_tvl_delta_by_token(snapshot)
        ]
        as_of_block = max(
            (block.block_number for block in snapshot["blocks"]), default=None
        )
        for token, token_rows in group(rollups, "token").items():
            measures = ("tvl", "volume", "fees", "swap_count", "revenue")
            sums = {
                name: sum(row.get(name, 0) for row in token_rows) for name in measures
            }
            rows.append(
                Row(sums, refresh=refresh, token=token, as_of_block=as_of_block)
            )
    return rows


def protocol_fee_balances(tables: RowTables) -> list[Row]:
    synced_tables = _get_synced_tables(
        tables | {"protocol_fees_withdrawn": tables["backup_protocol_fees_withdrawn"]}
    )
    accrued = Counter()
    withdrawals = group(synced_tables["protocol_fees_withdrawn"], "token")
    for update in reports.events(synced_tables, "position_updates"):
        for token, net_amount in (
            (update.token0, -update.delta0),
            (update.token1, -update.delta1),
        ):
            if net_amount > 0 and update.fee:
                accrued[token] += (
                    math.ceil(Fraction(net_amount * 2**64, 2**64 - update.fee))
                    - net_amount
                )
    rows = []
    for token in {*accrued, *withdrawals}:
        withdrawn = sum(int(row.amount) for row in withdrawals[token])
        sums = dict(
            accrued=str(accrued[token]),
            withdrawn=str(withdrawn),
            balance=str(accrued[token] - withdrawn),
        )
        rows.append(Row(sums, token=token, withdrawal_count=len(withdrawals[token])))
    return rows


def prune_journal(tables: RowTables) -> list[Row]:
    stream = replay({}, tables["stream_messages"])
    rows = [
        message.only(
            *("seq", "msg_type"),
            cut=cut_of(message),
            log_count=len(message.get("logs") or []) * is_data_message(message),
            live=message.orphaned_by_seq is None if is_data_message(message) else None,
        )
        for message in stream.messages
        if cut_of(message) is not None
    ]
    horizon = max(
        (delivery.block_number - 500_000 for delivery in stream.deliveries),
        default=None,
    )
    pruned_count = next(
        (
            index
            for index, row in enumerate(rows)
            if horizon is None or row.cut > horizon
        ),
        0,
    )
    prune_stats = {
        "dropped_messages": pruned_count,
        "dropped_logs": sum(row.log_count for row in rows[:pruned_count]),
    }
    return [Row(row, horizon=horizon, **prune_stats) for row in rows[pruned_count:]]


# Event declarations by contract. An asterisk marks an indexed field; the None key covers all other contracts.
_ORDER_KEY = "(address,address,uint64,uint256,uint256)"
_EVENT_DECLARATIONS = {
    CONTRACTS.core: [
        "PoolInitialized(bytes32,(address,address,bytes32),int32,uint96)",
        "PositionUpdated(address,bytes32,(bytes32,(int32,int32),int128),int128,int128)",
        "PositionFeesCollected(bytes32,(bytes32,address,(int32,int32)),uint128,uint128)",
        "ProtocolFeesWithdrawn(address,address,uint256)",
        "FeesAccumulated(bytes32,uint128,uint128)",
        "ExtensionRegistered(address)",
    ],
    CONTRACTS.twamm: [
        f"OrderUpdated(address,bytes32,{_ORDER_KEY},int112)",
        f"OrderProceedsWithdrawn(address,bytes32,{_ORDER_KEY},uint128)",
    ],
    CONTRACTS.incentives: [
        f"{name}((address,address,bytes32),uint128)" for name in ("Funded", "Refunded")
    ],
    CONTRACTS.wrappers: ["TokenWrapperDeployed(address,uint256,address)"],
    **dict.fromkeys(
        [CONTRACTS.positions, CONTRACTS.orders],
        ["Transfer(address*,address*,uint256*)"],
    ),
    **dict.fromkeys([CONTRACTS.oracle, CONTRACTS.mev_resist], []),
    None: ["Transfer(address*,address*,uint256)"],
}


@cache
def _compute_topic(declaration: str) -> str:
    return (
        "0x"
        + hash_batch(pa.array([declaration.replace("*", "").encode()]))[0].as_py().hex()
    )


def _decode_declared_fields(log: Row, declaration: str) -> Iterator[Row]:
    name, *tokens = re.findall(r"[\w*]+|.", declaration)
    first_topic, *topics = [(topic or "").lower() for topic in log.topics or [None]]
    data = "0x" if log.data is None else log.data.lower()
    indexed_count = declaration.count("*")
    is_valid = (
        re.fullmatch(
            f"0x[0-9a-f]{{{64 * (declaration.count(',') + 1 - indexed_count)}}}", data
        )
        and (
            not indexed_count
            or re.fullmatch(
                f"( 0x[0-9a-f]{{64}}){{{indexed_count}}}", " ".join(["", *topics])
            )
        )
        and log.transaction_hash is not None
        and all(
            index in range(32768) for index in (log.transaction_index, log.log_index)
        )
    )
    words, path = re.findall(".{64}", data[2:]), []
    for token in (
        tokens if is_valid and first_topic == _compute_topic(declaration) else []
    ):
        if token in "(,)":
            path = {
                "(": [*path, 0],
                ",": [*path[:-1], sum(path[-1:]) + 1],
                ")": path[:-1],
            }[token]
            continue
        abi_type = token.rstrip("*")
        bits = {"address": 160, "bytes32": 256}.get(abi_type) or int(
            abi_type.strip("uint")
        )
        value = int((words if abi_type == token else topics).pop(0), 16) % 2**bits
        value -= 2**bits * (abi_type.startswith("int") and 2 * value >= 2**bits)
        yield log.only(
            "emitter",
            event_id=log.block_number * 2**32
            + log.transaction_index * 2**16
            + log.log_index,
            event_name=name,
            path=".".join(map(str, path)),
            field_type=abi_type,
            value=str(value) if "int" in abi_type else f"0x{value:0{bits // 4}x}",
        )


def index_events_from_abi(tables: RowTables) -> list[Row]:
    logs = (
        log
        for log in _replay_stream(tables).logs
        if log.live and log.emitter is not None
    )
    candidates = (
        (log, declaration)
        for log in logs
        for declaration in _EVENT_DECLARATIONS.get(
            log.emitter, _EVENT_DECLARATIONS[None]
        )
    )
    return [
        field
        for log, declaration in candidates
        for field in _decode_declared_fields(log, declaration)
    ]


def stream_token_transfers(tables: RowTables) -> list[Row]:
    names = {"0": "from_address", "1": "to_address", "2": "value"}
    erc20_fields = [
        field
        for field in index_events_from_abi(tables)
        if field.emitter not in _EVENT_DECLARATIONS
    ]
    return [
        Row(
            {names[field.path]: field.value for field in fields},
            event_id=event_id,
            token=token,
        )
        for (event_id, token), fields in group(
            erc20_fields, "event_id", "emitter"
        ).items()
    ]


def logged_deliveries(tables: RowTables) -> list[Row]:
    stream = _replay_stream(tables)
    routed_counts = Counter(log.seq for log in stream.logs if log.route)
    return [
        delivery.only(
            "seq", "block_number", "block_time", routed_logs=routed_counts[delivery.seq]
        )
        for delivery in stream.deliveries
    ]
