WITH last_executions AS (
    SELECT * FROM twamm_virtual_order_executions JOIN blocks USING (block_number)
    QUALIFY event_id = max(event_id) OVER (PARTITION BY pool_key_hash)
), rates AS (
    SELECT e.pool_key_hash,
           e.token0_sale_rate + coalesce(sum(u.sale_rate_delta0), 0) AS token0_sale_rate,
           e.token1_sale_rate + coalesce(sum(u.sale_rate_delta1), 0) AS token1_sale_rate,
           e.block_time AS last_virtual_execution_time,
           greatest(e.event_id, max(u.event_id)) AS last_order_event_id
    FROM last_executions e
    LEFT JOIN twamm_order_updates u
        ON u.pool_key_hash = e.pool_key_hash AND u.event_id > e.event_id
        AND u.start_time <= e.block_time AND e.block_time < u.end_time
    GROUP BY e.pool_key_hash, e.token0_sale_rate, e.token1_sale_rate, e.block_time, e.event_id
)
SELECT * EXCLUDE (last_order_event_id), greatest(
    last_order_event_id,
    (SELECT max(event_id) FROM position_updates WHERE pool_key_hash = r.pool_key_hash),
    coalesce(
        (SELECT max(event_id) FROM swaps WHERE pool_key_hash = r.pool_key_hash),
        (SELECT max(event_id) FROM pool_initializations WHERE pool_key_hash = r.pool_key_hash))
) AS last_event_id
FROM rates r
