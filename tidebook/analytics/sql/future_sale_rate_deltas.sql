WITH changes AS (
    SELECT pool_key_hash, change_time, sum(delta0) AS net_sale_rate_delta0, sum(delta1) AS net_sale_rate_delta1
    FROM (
        SELECT pool_key_hash, start_time AS change_time, sale_rate_delta0 AS delta0, sale_rate_delta1 AS delta1
        FROM twamm_order_updates
        UNION ALL SELECT pool_key_hash, end_time, -sale_rate_delta0, -sale_rate_delta1 FROM twamm_order_updates
    )
    GROUP BY pool_key_hash, change_time
    HAVING sum(delta0) <> 0 OR sum(delta1) <> 0
)
SELECT *
FROM changes c
WHERE change_time > (
    SELECT arg_max(block_time, event_id)
    FROM twamm_virtual_order_executions JOIN blocks USING (block_number)
    WHERE pool_key_hash = c.pool_key_hash
)
