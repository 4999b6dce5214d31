SELECT e.event_id, e.pool_key_hash, count(u.event_id) AS updates_in_force,
       e.token0_sale_rate - coalesce(sum(u.sale_rate_delta0), 0) AS difference0,
       e.token1_sale_rate - coalesce(sum(u.sale_rate_delta1), 0) AS difference1
FROM twamm_virtual_order_executions e
JOIN blocks b USING (block_number)
LEFT JOIN twamm_order_updates u
    ON u.pool_key_hash = e.pool_key_hash AND u.event_id < e.event_id
    AND u.start_time <= b.block_time AND b.block_time < u.end_time
GROUP BY e.event_id, e.pool_key_hash, e.token0_sale_rate, e.token1_sale_rate
