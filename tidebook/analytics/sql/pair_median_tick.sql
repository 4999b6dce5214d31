WITH timed AS (
    SELECT *, arg_max(block_time, event_id) OVER (PARTITION BY token0, token1) AS last_swap_time
    FROM swaps JOIN pool_keys USING (pool_key_hash) JOIN blocks USING (block_number)
    WHERE liquidity_after <> 0
)
SELECT token0, token1, last_swap_time, count(*) AS swap_count, median(tick_after::DOUBLE) AS median_tick,
       round_even(median(tick_after::DOUBLE), 0)::INT AS reference_tick
FROM timed
WHERE epoch(block_time) >= epoch(last_swap_time) - 3600
GROUP BY token0, token1, last_swap_time
