WITH trips AS (
    SELECT *, lead(event_id) OVER position_order AS remove_event_id
    FROM position_updates
    WINDOW position_order AS (PARTITION BY pool_key_hash, locker, salt, lower_bound, upper_bound ORDER BY event_id)
    QUALIFY liquidity_delta > 0 AND lead(liquidity_delta) OVER position_order = -liquidity_delta
        AND lead(block_number) OVER position_order = block_number
)
SELECT t.event_id AS add_event_id, remove_event_id, t.pool_key_hash, t.locker, liquidity_delta AS liquidity,
       traded.*, collected.*
FROM trips t, LATERAL (
    SELECT count(*) AS swap_count, sum(abs(s.delta0)) AS volume0, sum(abs(s.delta1)) AS volume1
    FROM swaps s
    WHERE s.pool_key_hash = t.pool_key_hash AND s.event_id BETWEEN t.event_id AND t.remove_event_id
) traded, LATERAL (
    SELECT coalesce(sum(c.delta0), 0) AS fees0, coalesce(sum(c.delta1), 0) AS fees1
    FROM position_fees_collected c
    WHERE c.pool_key_hash = t.pool_key_hash AND c.owner = t.locker AND c.salt = t.salt
        AND c.lower_bound = t.lower_bound AND c.upper_bound = t.upper_bound
        AND c.event_id BETWEEN t.event_id AND t.remove_event_id
) collected
WHERE swap_count > 0
