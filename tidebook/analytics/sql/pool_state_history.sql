WITH timeline AS (
    SELECT event_id, pool_key_hash, 'swap' AS kind FROM swaps
    UNION ALL SELECT event_id, pool_key_hash, 'initialization' FROM pool_initializations
    UNION ALL SELECT event_id, pool_key_hash, 'position' FROM position_updates
), based AS (
    SELECT e.*, coalesce(s.event_id, i.event_id) AS base_id, coalesce(s.sqrt_ratio_after, i.sqrt_ratio) AS sqrt_ratio,
           coalesce(s.tick_after, i.tick) AS tick, coalesce(s.liquidity_after, 0) AS base_liquidity
    FROM timeline e
    ASOF LEFT JOIN swaps s ON s.pool_key_hash = e.pool_key_hash AND s.event_id <= e.event_id
    ASOF LEFT JOIN pool_initializations i ON i.pool_key_hash = e.pool_key_hash AND i.event_id <= e.event_id
)
SELECT e.event_id, e.pool_key_hash, e.kind, e.sqrt_ratio, e.tick,
       e.base_liquidity + coalesce(sum(u.liquidity_delta), 0) AS liquidity
FROM based e
LEFT JOIN position_updates u
    ON u.pool_key_hash = e.pool_key_hash AND u.event_id > e.base_id AND u.event_id <= e.event_id
    AND u.lower_bound <= e.tick AND e.tick < u.upper_bound
GROUP BY e.event_id, e.pool_key_hash, e.kind, e.sqrt_ratio, e.tick, e.base_liquidity
