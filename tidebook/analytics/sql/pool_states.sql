WITH prices AS (
    SELECT pool_key_hash, 1 AS is_swap, event_id, sqrt_ratio_after AS sqrt_ratio, tick_after AS tick,
           liquidity_after AS liquidity
    FROM swaps
    UNION ALL
    SELECT pool_key_hash, 0, event_id, sqrt_ratio, tick, 0 FROM pool_initializations
), bases AS (
    SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY pool_key_hash ORDER BY is_swap DESC, event_id DESC) = 1
)
SELECT pool_key_hash, b.sqrt_ratio, b.tick,
       coalesce(b.liquidity, 0) + coalesce(sum(u.liquidity_delta)
           FILTER (u.event_id > b.event_id AND u.lower_bound <= b.tick AND b.tick < u.upper_bound), 0) AS liquidity,
       greatest(b.event_id, max(u.event_id)) AS last_event_id,
       max(u.event_id) AS last_liquidity_update_event_id
FROM pool_keys
LEFT JOIN bases b USING (pool_key_hash)
LEFT JOIN position_updates u USING (pool_key_hash)
GROUP BY pool_key_hash, b.sqrt_ratio, b.tick, b.liquidity, b.event_id
