WITH spells AS (
    SELECT *, sum(liquidity_delta) OVER position_order AS liquidity, lead(event_id) OVER position_order AS until
    FROM position_updates
    WINDOW position_order AS (PARTITION BY pool_key_hash, locker, salt, lower_bound, upper_bound ORDER BY event_id)
), shares AS (
    SELECT p.pool_key_hash, p.locker, p.salt, p.lower_bound, p.upper_bound, s.delta0, s.delta1,
           fee::DOUBLE / pow(2, 64) * p.liquidity::DOUBLE / s.liquidity_after::DOUBLE AS rate
    FROM spells p
    JOIN pool_keys USING (pool_key_hash)
    LEFT JOIN swaps s
        ON s.pool_key_hash = p.pool_key_hash AND s.event_id > p.event_id AND (s.event_id < p.until OR p.until IS NULL)
        AND p.liquidity > 0 AND s.liquidity_after > 0 AND p.lower_bound <= s.tick_after AND s.tick_after < p.upper_bound
)
SELECT pool_key_hash, locker, salt, lower_bound, upper_bound, count(delta0) AS swap_count,
       coalesce(sum(delta0::DOUBLE * rate) FILTER (delta0 >= 0), 0) AS earned0,
       coalesce(sum(delta1::DOUBLE * rate) FILTER (delta0 < 0), 0) AS earned1
FROM shares
GROUP BY ALL
