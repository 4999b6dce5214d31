"""Row-by-row reference implementations of high-precision reports, using Python's unbounded integers and fractions."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from tests.support.chain import pack_config, hash_words, word
from tests.support.rows import Row, RowTables, group, run_sql
from tidebook.config import DEFAULT_CONTRACTS, ZERO_ADDRESS
from tidebook.plain_sql import load_sql
from tidebook.sources.schemas import POSITION_KEY

HOUR, DAY, ONE = 3600, 86_400, 2**64


def run_reference_sql(name: str, tables: RowTables) -> list[Row]:
    """Run a report's reference SQL query and return its rows."""
    return run_sql(load_sql("analytics", name), tables)


def events(tables: RowTables, name: str) -> list[Row]:
    """Return a fact table's rows in event order, enriched with the pool key, ``time``, ``hour`` and ``day``."""
    block_times = {block.block_number: block.block_time for block in tables["blocks"]}
    keys = {key.pool_key_hash: key for key in tables["pool_keys"]}
    rows = []
    for row in sorted(tables[name], key=lambda row: row.event_id):
        time = block_times[row.block_number]
        rows.append(
            Row(
                {**keys.get(row.get("pool_key_hash"), {}), **row},
                time=time,
                hour=time - time % HOUR,
                day=time // DAY,
            )
        )
    return rows


def now(tables: RowTables) -> int:
    return max((block.block_time for block in tables["blocks"]), default=0)


def _gross_amount(net: int, fee: int) -> int:
    return math.ceil(Fraction(net * ONE, ONE - fee))


def _make_flow(event: Row, side: int, **amounts: int) -> Row:
    return event.only(
        "pool_key_hash",
        "hour",
        "day",
        side=side,
        token=event[f"token{side}"],
        **amounts,
    )


def swap_flows(tables: RowTables) -> list[Row]:
    flows = []
    for swap in events(tables, "swaps"):
        side = 0 if swap.delta0 >= 0 else 1
        amount_in = swap[f"delta{side}"]
        flows.append(
            _make_flow(
                swap,
                side,
                volume=amount_in,
                fees=amount_in * swap.fee // ONE,
                swap_count=1,
            )
        )
    return flows


def _unpivot_sides(
    tables: RowTables, name: str, prefix: str
) -> list[tuple[Row, int, int]]:
    return [
        (event, side, event[f"{prefix}{side}"])
        for event in events(tables, name)
        for side in (0, 1)
    ]


def _donations(tables: RowTables) -> list[Row]:
    return [
        _make_flow(event, side, fees=amount)
        for event, side, amount in _unpivot_sides(tables, "fees_accumulated", "amount")
        if amount > 0
    ]


def _revenues(tables: RowTables) -> list[Row]:
    return [
        _make_flow(update, side, revenue=_gross_amount(-delta, update.fee) + delta)
        for update, side, delta in _unpivot_sides(tables, "position_updates", "delta")
        if delta < 0 and update.fee
    ]


def _tvl_changes(tables: RowTables) -> list[Row]:
    changes = [(*entry, "swaps") for entry in _unpivot_sides(tables, "swaps", "delta")]
    changes += [
        (*entry, "donations")
        for entry in _unpivot_sides(tables, "fees_accumulated", "amount")
    ]
    for collection, side, delta in _unpivot_sides(
        tables, "position_fees_collected", "delta"
    ):
        changes.append((collection, side, -delta, "collections"))
    for update, side, delta in _unpivot_sides(tables, "position_updates", "delta"):
        change = (
            (_gross_amount(delta, update.fee), "withdrawals")
            if update.liquidity_delta < 0
            else (delta, "deposits")
        )
        changes.append((update, side, *change))
    return [
        Row(_make_flow(event, side, delta=delta), source=source)
        for event, side, delta, source in changes
    ]


def _sum_by_key(rows: list[Row], key: tuple[str, ...], *measures: str) -> list[Row]:
    return [
        group_rows[0].only(
            *key,
            **{name: sum(row.get(name, 0) for row in group_rows) for name in measures},
        )
        for group_rows in group(rows, *key).values()
    ]


def _sum_by_side(rows: list[Row], measure: str, name: str) -> dict[str, int]:
    return {
        name.format(side): sum(row.get(measure, 0) for row in rows if row.side == side)
        for side in (0, 1)
    }


_HOURLY_KEY = ("pool_key_hash", "hour", "token")


def hourly_volume_by_token(tables: RowTables) -> list[Row]:
    return _sum_by_key(
        swap_flows(tables) + _donations(tables),
        _HOURLY_KEY,
        "volume",
        "fees",
        "swap_count",
    )


def hourly_revenue_by_token(tables: RowTables) -> list[Row]:
    return _sum_by_key(_revenues(tables), _HOURLY_KEY, "revenue")


def hourly_tvl_delta_by_token(tables: RowTables) -> list[Row]:
    return _sum_by_key(_tvl_changes(tables), _HOURLY_KEY, "delta")


def hourly_tvl_flows(tables: RowTables) -> list[Row]:
    key = ("pool_key_hash", "hour", "source")
    return [
        group_rows[0].only(
            *key,
            **_sum_by_side(group_rows, "delta", "delta{}"),
            event_count=len(group_rows) // 2,
        )
        for group_rows in group(_tvl_changes(tables), *key).values()
    ]


def sandwich_exposure(tables: RowTables) -> list[Row]:
    victim_ids = {
        attack.victim_event_id
        for attack in run_reference_sql("sandwich_attacks", tables)
    }
    rows = []
    for extension, swaps in group(events(tables, "swaps"), "extension").items():
        row = Row(
            extension=extension,
            mev_resist=extension == DEFAULT_CONTRACTS.mev_resist,
            swap_count=len(swaps),
        )
        row.update(
            pool_count=len(group(swaps, "pool_key_hash")),
            victim_count=sum(s.event_id in victim_ids for s in swaps),
        )
        rows.append(Row(row, victim_share=row.victim_count / len(swaps)))
    return rows


def hourly_price_data(tables: RowTables) -> list[Row]:
    key = ("token0", "token1", "hour")
    block_totals = []
    for swaps in group(events(tables, "swaps"), *key, "block_number").values():
        net0 = sum(swap.delta0 for swap in swaps)
        net1 = sum(swap.delta1 for swap in swaps)
        if net0 and net1:
            block_totals.append(
                swaps[0].only(
                    *key,
                    k_volume=abs(net0 * net1),
                    total=net1**2,
                    swap_count=len(swaps),
                )
            )
    return [
        Row(
            row,
            k_volume=str(row.k_volume),
            total=str(row.total),
            price=row.total / row.k_volume,
        )
        for row in _sum_by_key(block_totals, key, "k_volume", "total", "swap_count")
    ]


def last_24h_pool_stats(tables: RowTables) -> list[Row]:
    flows = group(
        swap_flows(tables) + _donations(tables) + _tvl_changes(tables), "pool_key_hash"
    )
    window_start, rows = now(tables) - DAY, []
    for key in tables["pool_keys"]:
        recent_flows = [
            flow for flow in flows[key.pool_key_hash] if flow.hour >= window_start
        ]
        row = key.only(
            "pool_key_hash",
            **_sum_by_side(flows[key.pool_key_hash], "delta", "tvl{}_total"),
        )
        for measure, name in (
            ("volume", "volume{}_24h"),
            ("fees", "fees{}_24h"),
            ("delta", "tvl{}_delta_24h"),
        ):
            row.update(_sum_by_side(recent_flows, measure, name))
        rows.append(row)
    return rows


def realized_volatility(tables: RowTables) -> list[Row]:
    end, rows = now(tables), []
    recent_prices = [
        row for row in hourly_price_data(tables) if end - 7 * DAY <= row.hour <= end
    ]
    for prices in group(
        sorted(recent_prices, key=lambda row: row.hour), "token0", "token1"
    ).values():
        if len(prices) >= 3:
            volatility = math.sqrt(
                sum(
                    math.log(curr.price / prev.price) ** 2
                    for prev, curr in pairwise(prices[1:])
                )
            )
            row = prices[0].only(
                "token0",
                "token1",
                realized_volatility=volatility,
                observation_count=len(prices) - 1,
            )
            rows.append(
                Row(
                    row,
                    volatility_in_ticks=int(
                        Decimal(volatility) / Decimal("1.000001").ln()
                    ),
                )
            )
    return rows


@cache
def _power(base: str, exponent: Fraction | int) -> Fraction:
    with localcontext() as context:
        context.prec = 50
        return Fraction(
            Decimal(base) ** (Decimal(exponent.numerator) / exponent.denominator)
        )


def _ratio_to_ticks(ratio: Decimal) -> Decimal:
    return (1 + ratio).ln() / Decimal("1.000001").ln()


def market_depth(tables: RowTables) -> list[Row]:
    medians = {
        (row.token0, row.token1): row.reference_tick
        for row in run_reference_sql("pair_median_tick", tables)
    }
    segments = group(
        (
            row
            for row in run_reference_sql("liquidity_segments", tables)
            if row.liquidity
        ),
        "pool_key_hash",
    )

    def get_segment_amounts(
        pool: str, start: float, end: float, sign: int
    ) -> list[float]:
        overlaps = [
            (seg.liquidity, max(seg.tick_start, start), min(seg.tick_end, end))
            for seg in segments[pool]
        ]
        return [
            float(
                liquidity
                * sign
                * (_power("1.0000005", sign * high) - _power("1.0000005", sign * low))
            )
            for liquidity, low, high in overlaps
            if low < high
        ]

    rows = []
    for level in range(41):
        percent = Decimal("0.00005") * Decimal("1.21") ** level
        depth_ticks = math.floor(_ratio_to_ticks(percent))
        for key in tables["pool_keys"]:
            fee = math.ceil(_ratio_to_ticks(Decimal(key.fee) / ONE))
            mid_tick = medians.get((key.token0, key.token1))
            below = above = (-math.inf, math.inf)
            if mid_tick is not None:
                below = (mid_tick - depth_ticks, mid_tick - fee)
                above = (mid_tick + fee, mid_tick + depth_ticks)
            amounts0 = get_segment_amounts(key.pool_key_hash, *above, -1)
            amounts1 = get_segment_amounts(key.pool_key_hash, *below, 1)
            if fee < depth_ticks and (amounts0 or amounts1):
                row = key.only(
                    "pool_key_hash", depth_level=level, depth_percent=float(percent)
                )
                row.update(
                    depth0=float(math.floor(math.fsum(amounts0))),
                    depth1=float(math.floor(math.fsum(amounts1))),
                )
                rows.append(Row(row, has_reference_price=mid_tick is not None))
    return rows


def daily_pool_tvl(tables: RowTables) -> list[Row]:
    today = now(tables) // DAY
    return [
        Row(
            pool_key_hash=pool,
            day=day,
            **_sum_by_side(
                [flow for flow in flows if flow.day == day], "delta", "delta{}"
            ),
            **_sum_by_side(
                [flow for flow in flows if flow.day <= day], "delta", "tvl{}"
            ),
        )
        for pool, flows in group(_tvl_changes(tables), "pool_key_hash").items()
        for day in range(min(flow.day for flow in flows), today + 1)
    ]


def token_daily_stats(tables: RowTables) -> list[Row]:
    flows = swap_flows(tables) + _donations(tables) + _revenues(tables)
    pools = {
        key: {flow.pool_key_hash for flow in day_flows}
        for key, day_flows in group(flows, "token", "day").items()
    }
    rows = _sum_by_key(
        flows, ("token", "day"), "volume", "fees", "revenue", "swap_count"
    )
    return [Row(row, pool_count=len(pools[row.token, row.day])) for row in rows]


def rolling_24h_volume(tables: RowTables) -> list[Row]:
    rows = []
    for pool, flows in group(swap_flows(tables), "pool_key_hash").items():
        flows_by_hour = dict(group(flows, "hour"))
        for hour in flows_by_hour:
            window_flows = [
                flow
                for lag in range(24)
                for flow in flows_by_hour.get(hour - lag * HOUR, [])
            ]
            sums = {
                **_sum_by_side(window_flows, "volume", "volume{}"),
                **_sum_by_side(window_flows, "fees", "fees{}"),
            }
            rows.append(
                Row(pool_key_hash=pool, hour=hour, swap_count=len(window_flows), **sums)
            )
    return rows


def pool_fee_apr(tables: RowTables) -> list[Row]:
    sqrt_ratios = {
        state.pool_key_hash: state.sqrt_ratio
        for state in run_reference_sql("pool_states", tables)
    }
    rows = []
    for stats in last_24h_pool_stats(tables):
        if (
            sqrt_ratios[stats.pool_key_hash]
            and min(stats.tvl0_total, stats.tvl1_total) >= 0
        ):
            price = int(sqrt_ratios[stats.pool_key_hash]) ** 2 / 2**256
            tvl = stats.tvl0_total * price + stats.tvl1_total
            fees = stats.fees0_24h * price + stats.fees1_24h
            if tvl > 0:
                rows.append(
                    stats.only(
                        "pool_key_hash",
                        price=price,
                        tvl_value=tvl,
                        fees_value=fees,
                        apr=365 * fees / tvl,
                    )
                )
    return rows


def pool_config_pack(tables: RowTables) -> list[Row]:
    return [
        key.only("pool_key_hash", "token0", "token1", config=pack_config(key))
        for key in tables["pool_keys"]
    ]


def _valued_positions(tables: RowTables) -> list[Row]:
    ticks = {
        state.pool_key_hash: state.tick
        for state in run_reference_sql("pool_states", tables)
    }
    rows = []
    for position in run_reference_sql("position_balances", tables):
        if (tick := ticks[position.pool_key_hash]) is not None:
            bounds = sorted(
                [
                    position.lower_bound,
                    min(max(tick, position.lower_bound), position.upper_bound),
                    position.upper_bound,
                ]
            )
            low, clamped, high = (
                _power("1.000001", Fraction(bound, 2)) for bound in bounds
            )
            liquidity = max(position.liquidity, 0)
            rows.append(
                Row(
                    position,
                    tick=tick,
                    held0=liquidity * (1 / clamped - 1 / high),
                    held1=liquidity * (clamped - low),
                )
            )
    return rows


def wallet_portfolios(tables: RowTables) -> list[Row]:
    keys = {key.pool_key_hash: key for key in tables["pool_keys"]}
    holdings = [
        position.only(
            "holder",
            token=keys[position.pool_key_hash][f"token{side}"],
            position_count=1,
            amount=float(position[f"held{side}"]),
        )
        for position in _valued_positions(tables)
        if position.liquidity > 0 and position.holder not in (None, ZERO_ADDRESS)
        for side in (0, 1)
    ]
    return _sum_by_key(holdings, ("holder", "token"), "position_count", "amount")


def position_returns(tables: RowTables) -> list[Row]:
    rows = []
    for position in _valued_positions(tables):
        hold_value, open_value, withdrawn, fees = (
            float(
                position[f"{prefix}0"] * _power("1.000001", position.tick)
                + position[f"{prefix}1"]
            )
            for prefix in ("deposited", "held", "withdrawn", "fees")
        )
        if hold_value > 0:
            values = dict(
                hold_value=hold_value,
                open_value=open_value,
                withdrawn_value=withdrawn,
                fees_value=fees,
            )
            rows.append(
                position.only(
                    *POSITION_KEY,
                    **values,
                    return_ratio=(open_value + withdrawn + fees) / hold_value,
                )
            )
    return rows


def twamm_order_progress(tables: RowTables) -> list[Row]:
    order_key = ("pool_key_hash", "owner", "salt", "start_time", "end_time")
    as_of_time = now(tables)
    rows = []
    for updates in group(events(tables, "twamm_order_updates"), *order_key).values():
        row = updates[0].only(*order_key)
        durations = [
            max(min(row.end_time, as_of_time) - max(row.start_time, update.time), 0)
            for update in updates
        ]
        for side in (0, 1):
            rates = [update[f"sale_rate_delta{side}"] for update in updates]
            row[f"sale_rate{side}"] = sum(rates)
            row[f"sold{side}"] = (
                sum(rate * seconds for rate, seconds in zip(rates, durations)) >> 32
            )
            row[f"remaining{side}"] = (
                sum(rates) * max(row.end_time - max(row.start_time, as_of_time), 0)
                >> 32
            )
        status_conditions = {
            "cancelled": max(row.sale_rate0, row.sale_rate1) <= 0,
            "ended": row.end_time <= as_of_time,
            "scheduled": row.start_time > as_of_time,
            "active": True,
        }
        rows.append(
            Row(
                row,
                status=next(
                    status
                    for status, condition in status_conditions.items()
                    if condition
                ),
            )
        )
    return rows


def oracle_hourly_averages(tables: RowTables) -> list[Row]:
    def interpolate(series: dict[int, Row], column: str, time: int) -> Fraction:
        prev_time = max(t for t in series if t <= time)
        next_time = min(t for t in series if t >= time)
        prev_value = int(series[prev_time][column])
        next_value = int(series[next_time][column])
        return prev_value + Fraction(
            (next_value - prev_value) * (time - prev_time), next_time - prev_time or 1
        )

    rows = []
    for snapshots in group(
        events(tables, "oracle_snapshots"), "emitter", "token"
    ).values():
        series = {snapshot.snapshot_block_timestamp: snapshot for snapshot in snapshots}
        for hour in range(
            math.ceil(min(series) / HOUR) * HOUR, max(series) - HOUR + 1, HOUR
        ):
            tick_seconds, seconds_per_liquidity = (
                interpolate(series, column, hour + HOUR)
                - interpolate(series, column, hour)
                for column in (
                    "snapshot_tick_cumulative",
                    "snapshot_seconds_per_liquidity_cumulative",
                )
            )
            liquidity = (
                float(HOUR * 2**128 / seconds_per_liquidity)
                if seconds_per_liquidity > 0
                else None
            )
            rows.append(
                snapshots[0].only(
                    "emitter",
                    "token",
                    hour=hour,
                    mean_tick=float(tick_seconds / HOUR),
                    mean_liquidity=liquidity,
                )
            )
    return rows


def token_prices_in_native(tables: RowTables) -> list[Row]:
    edges = defaultdict(list)
    priced_swaps = [swap for swap in events(tables, "swaps") if swap.liquidity_after]
    for (token0, token1), swaps in group(priced_swaps, "token0", "token1").items():
        edges[token0].append((-len(swaps), token1, swaps[-1].tick_after))
        edges[token1].append((-len(swaps), token0, -swaps[-1].tick_after))
    visited = {}
    frontier = {ZERO_ADDRESS: Row(token=ZERO_ADDRESS, hops=0, via=None, price_tick=0)}
    while frontier:
        visited.update(frontier)
        prev_frontier, frontier = frontier, {}
        for token in edges.keys() - visited.keys():
            if candidates := [
                edge for edge in edges[token] if edge[1] in prev_frontier
            ]:
                _, via, tick = min(candidates)
                frontier[token] = Row(
                    token=token,
                    hops=visited[via].hops + 1,
                    via=via,
                    price_tick=visited[via].price_tick + tick,
                )
    return list(visited.values())


def wallet_clusters(tables: RowTables) -> list[Row]:
    clusters: dict[str, set[str]] = {}
    for transfer in tables["position_transfers"]:
        wallets = {transfer.from_address, transfer.to_address} - {ZERO_ADDRESS}
        merged = wallets.union(*(clusters.get(wallet, ()) for wallet in wallets))
        clusters.update(dict.fromkeys(merged, merged))
    return [
        Row(wallet=wallet, cluster=min(cluster), cluster_size=len(cluster))
        for wallet, cluster in clusters.items()
    ]


def token_centrality(tables: RowTables) -> list[Row]:
    tokens = sorted(
        {key[side] for key in tables["pool_keys"] for side in ("token0", "token1")}
    )
    if not tokens:
        return []
    token_index = {token: index for index, token in enumerate(tokens)}
    token_count = len(tokens)
    swaps = [swap for swap in events(tables, "swaps") if swap.delta0]
    edges = [
        (swap.token0, swap.token1) if swap.delta0 > 0 else (swap.token1, swap.token0)
        for swap in swaps
    ]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    transition_matrix = np.tile(
        [0.0 if out_degree[token] else 1 / token_count for token in tokens],
        (token_count, 1),
    )
    for source, target in edges:
        transition_matrix[token_index[target], token_index[source]] += (
            1 / out_degree[source]
        )
    scores = np.linalg.solve(
        np.eye(token_count) - 0.85 * transition_matrix,
        np.full(token_count, 0.15 / token_count),
    )
    return [
        Row(
            token=token,
            out_swaps=out_degree[token],
            in_swaps=in_degree[token],
            score=float(score),
        )
        for token, score in zip(tokens, scores)
    ]


def _pool_curve(
    pool: Row, updates: list[Row], direction: int
) -> list[tuple[Decimal, Decimal, int, Decimal]]:
    """Return the segments in the swap direction as (start sqrt price, end sqrt price, liquidity, 1 - fee rate)."""
    bounds = sorted(
        {
            update[column]
            for update in updates
            for column in ("lower_bound", "upper_bound")
        }
    )
    segments = []
    for lower, upper in pairwise(bounds):
        liquidity = sum(
            row.liquidity_delta
            for row in updates
            if row.lower_bound <= lower < row.upper_bound
        )
        start_tick, end_tick = sorted(
            max(direction * tick, direction * pool.tick) for tick in (lower, upper)
        )
        if liquidity > 0 and start_tick < end_tick:
            sqrt_base = Decimal("1.000001").sqrt()
            segments.append(
                (
                    sqrt_base**start_tick,
                    sqrt_base**end_tick,
                    liquidity,
                    1 - Decimal(pool.fee) / ONE,
                )
            )
    return segments


def _find_optimal_output(
    segments: list[tuple[Decimal, Decimal, int, Decimal]], amount: Decimal
) -> float:
    """Return the output at the marginal price where the total input across all pools reaches ``amount``."""
    curves = [(*segment, segment[-1].sqrt()) for segment in segments]

    def simulate_swap(level: Decimal) -> tuple[Decimal, Decimal]:
        total_in = total_out = Decimal(0)
        for start, end, liquidity, fee_factor, scale in curves:
            if (stop := min(level * scale, end)) > start:
                total_in = total_in + liquidity * (stop - start) / fee_factor
                total_out = total_out + liquidity * (1 / start - 1 / stop)
        return total_in, total_out

    levels = [
        Decimal(0),
        *sorted(bound / curve[-1] for curve in curves for bound in curve[:2]),
    ]
    upper_index = bisect_left(levels, amount, key=lambda level: simulate_swap(level)[0])
    if upper_index == len(levels):
        return float(simulate_swap(levels[-1])[1])
    # The input is linear in the price level between adjacent levels, so interpolate.
    low, high = levels[upper_index - 1 : upper_index + 1]
    return float(
        simulate_swap(
            low
            + (high - low)
            * (amount - simulate_swap(low)[0])
            / (simulate_swap(high)[0] - simulate_swap(low)[0])
        )[1]
    )


def swap_quotes(tables: RowTables) -> list[Row]:
    ticks = {
        state.pool_key_hash: state.tick
        for state in run_reference_sql("pool_states", tables)
    }
    pools_with_ticks = [
        Row(key, tick=ticks[key.pool_key_hash]) for key in tables["pool_keys"]
    ]
    pools = group(
        (pool for pool in pools_with_ticks if pool.tick is not None), "token0", "token1"
    )
    updates = group(tables["position_updates"], "pool_key_hash")
    rows = []
    with localcontext() as context:
        context.prec = 120
        for pair, swaps in group(events(tables, "swaps"), "token0", "token1").items():
            for side, token_in in enumerate(pair):
                max_amount_in = max(swap[f"delta{side}"] for swap in swaps)
                curves = [
                    _pool_curve(pool, updates[pool.pool_key_hash], 2 * side - 1)
                    for pool in pools[pair]
                ]
                for percent in (1, 10, 100) if max_amount_in > 0 else ():
                    amount = Decimal(max_amount_in * percent) / 100
                    quote = Row(
                        token_in=token_in, size_percent=percent, amount_in=float(amount)
                    )
                    quote["single_out"] = max(
                        (_find_optimal_output(curve, amount) for curve in curves),
                        default=0.0,
                    )
                    quote["split_out"] = _find_optimal_output(sum(curves, []), amount)
                    rows.append(swaps[0].only("token0", "token1", **quote))
    return rows


def _mean_tick(prices: list[Row], start: int, end: int) -> Fraction | None:
    intervals = zip(prices, [*(next_price.time for next_price in prices[1:]), end])
    weighted = [
        (price.tick, max(min(valid_to, end) - max(price.time, start), 0))
        for price, valid_to in intervals
    ]
    total_seconds = sum(weight for _, weight in weighted)
    return (
        Fraction(sum(tick * weight for tick, weight in weighted), total_seconds)
        if total_seconds
        else None
    )


def twamm_execution_quality(tables: RowTables) -> list[Row]:
    order_key = ("pool_key_hash", "owner", "salt", "start_time", "end_time")
    price_events = [Row(swap, tick=swap.tick_after) for swap in events(tables, "swaps")]
    price_events += events(tables, "pool_initializations")
    prices = group(
        sorted(price_events, key=lambda event: event.event_id), "pool_key_hash"
    )
    updates = group(events(tables, "twamm_order_updates"), *order_key)
    rows = []
    for side in (0, 1):
        side_withdrawals = [
            row
            for row in events(tables, "backup_twamm_proceeds_withdrawals")
            if row[f"amount{side}"]
        ]
        for key, withdrawals in group(side_withdrawals, *order_key).items():
            latest = withdrawals[-1]
            proceeds = sum(row[f"amount{side}"] for row in withdrawals)
            end = min(latest.end_time, latest.time)
            rates = [
                (max(row.start_time, row.time), row[f"sale_rate_delta{side}"])
                for row in updates[key]
            ]
            sold = sum(rate * max(end - start, 0) for start, rate in rates) // 2**32
            if proceeds > 0 and sold > 0:
                mean_tick = _mean_tick(
                    prices[latest.pool_key_hash],
                    min(start for start, rate in rates if rate),
                    end,
                )
                twap = (
                    None
                    if mean_tick is None
                    else float(_power("1.000001", -mean_tick if side else mean_tick))
                )
                metrics = dict(
                    price=proceeds / sold,
                    market_price=twap,
                    quality=twap and proceeds / sold / twap,
                )
                rows.append(
                    latest.only(
                        *order_key, side=side, sold=sold, proceeds=proceeds, **metrics
                    )
                )
    return rows


def build_merkle_tree(nodes: list[str]) -> tuple[str | None, list[list[str]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            proof += nodes[index ^ 1 :][:1]
        pairs = [sorted(nodes[start : start + 2]) for start in range(0, len(nodes), 2)]
        nodes, indices = [
            hash_words(*pair) if pair[1:] else pair[0] for pair in pairs
        ], [i // 2 for i in indices]
    return nodes[0] if nodes else None, proofs


def build_incentive_drop(tables: RowTables) -> list[Row]:
    def group_events(name: str, column: str, *key: str) -> dict[object, list[Row]]:
        return group(
            (
                event.only("event_id", "time", column, *key)
                for event in events(tables, name)
            ),
            *key,
        )

    swaps = group_events("swaps", "tick_after", POSITION_KEY[0])
    inits = group_events("pool_initializations", "tick", POSITION_KEY[0])
    transfers = group_events("position_transfers", "to_address", "emitter", "token_id")
    sentinel = Row(time=now(tables))
    positions = group_events("position_updates", "liquidity_delta", *POSITION_KEY)
    points = defaultdict(Counter)
    for (pool, locker, salt, lower, upper), updates in positions.items():
        liquidity, tick, account = 0, None, locker
        timeline = sorted(
            updates + swaps[pool] + inits[pool] + transfers[locker, salt],
            key=lambda row: row.event_id,
        )
        for event, next_event in pairwise([*timeline, sentinel]):
            liquidity += event.get("liquidity_delta", 0)
            tick = event.get("tick_after", event.get("tick", tick))
            if "to_address" in event:
                account = (
                    locker if event.to_address == ZERO_ADDRESS else event.to_address
                )
            if (
                liquidity > 0
                and tick is not None
                and lower <= tick < upper
                and next_event.time > event.time
            ):
                points[pool][account] += liquidity * (next_event.time - event.time)

    amounts = Counter()
    for pool_points in points.values():
        amounts += {
            account: 10**18 * share // pool_points.total()
            for account, share in pool_points.items()
        }
    claims = [
        Row(account=owner, claim_index=i, amount=amounts[owner])
        for i, owner in enumerate(sorted(amounts))
    ]
    leaves = [
        hash_words(word(claim.claim_index), claim.account, word(claim.amount))
        for claim in claims
    ]
    root, proofs = build_merkle_tree(leaves)
    return [
        Row(claim, leaf=leaf, proof=proof, root=root)
        for claim, leaf, proof in zip(claims, leaves, proofs)
    ]
