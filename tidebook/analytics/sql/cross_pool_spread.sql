WITH priced AS (
    SELECT *, to_timestamp(epoch(block_time)::BIGINT // 3600 * 3600) AS hour
    FROM swaps JOIN pool_keys USING (pool_key_hash) JOIN blocks USING (block_number)
    WHERE liquidity_after <> 0
), standing AS (
    SELECT h.token0, h.token1, h.hour, s.pool_key_hash, arg_max(s.tick_after, s.event_id)::BIGINT AS tick
    FROM (SELECT DISTINCT token0, token1, hour FROM priced) h
    JOIN priced s ON s.token0 = h.token0 AND s.token1 = h.token1 AND s.hour <= h.hour
    GROUP BY ALL
)
SELECT token0, token1, hour, count(*) AS pool_count,
       first(pool_key_hash ORDER BY tick, pool_key_hash) AS low_pool,
       first(pool_key_hash ORDER BY tick DESC, pool_key_hash) AS high_pool,
       max(tick) - min(tick) AS spread_ticks
FROM standing
GROUP BY token0, token1, hour
HAVING count(*) >= 2
