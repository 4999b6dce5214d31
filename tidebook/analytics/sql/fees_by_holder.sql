WITH payments AS (
    SELECT coalesce(nullif(t.to_address, '0x' || repeat('0', 40)), c.owner) AS holder, c.pool_key_hash,
           unnest([token0, token1]) AS token, unnest([delta0, delta1]) AS amount
    FROM position_fees_collected c
    JOIN pool_keys USING (pool_key_hash)
    ASOF LEFT JOIN position_transfers t ON t.emitter = c.owner AND t.token_id = c.salt AND t.event_id < c.event_id
)
SELECT holder, token, sum(amount) AS fees, count(*) AS payment_count, count(DISTINCT pool_key_hash) AS pool_count
FROM payments
WHERE amount > 0
GROUP BY holder, token
