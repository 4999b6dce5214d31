SELECT pool_key_hash, to_timestamp(epoch(block_time)::BIGINT // 3600 * 3600) AS hour,
       arg_min(tick_after, event_id) AS open_tick, max(tick_after) AS high_tick,
       min(tick_after) AS low_tick, arg_max(tick_after, event_id) AS close_tick,
       pow(arg_max(sqrt_ratio_after, event_id)::DOUBLE / pow(2, 128), 2) AS close_price,
       sum(abs(delta0)) AS volume0, sum(abs(delta1)) AS volume1, count(*) AS swap_count
FROM swaps JOIN blocks USING (block_number)
WHERE liquidity_after <> 0
GROUP BY ALL
