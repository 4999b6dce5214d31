WITH in_periods AS (
    SELECT *, to_timestamp((epoch(block_time)::BIGINT // 900 - unnest([0, 1, 2, 3])) * 900) AS period_start
    FROM swaps JOIN blocks USING (block_number)
    WHERE liquidity_after <> 0
)
SELECT pool_key_hash, period_start, min(tick_after) AS low_tick, max(tick_after) AS high_tick,
       arg_max(tick_after, event_id)::BIGINT - arg_min(tick_after, event_id) AS net_ticks, count(*) AS swap_count
FROM in_periods
GROUP BY pool_key_hash, period_start
HAVING max(tick_after)::BIGINT - min(tick_after) >= 20000
