WITH trades AS (
    SELECT transaction_hash, locker, count(*) AS swap_count, count(DISTINCT pool_key_hash) AS pool_count,
           min(event_id) AS first_event_id
    FROM swaps GROUP BY ALL
), gains AS (
    SELECT transaction_hash, locker, token, -sum(delta) AS profit
    FROM (
        SELECT transaction_hash, locker, unnest([token0, token1]) AS token, unnest([delta0, delta1]) AS delta
        FROM swaps JOIN pool_keys USING (pool_key_hash)
    )
    GROUP BY ALL
)
SELECT transaction_hash, locker, token, profit, swap_count, pool_count, first_event_id
FROM gains JOIN trades USING (transaction_hash, locker)
QUALIFY swap_count >= 2 AND profit > 0 AND min(profit) OVER (PARTITION BY transaction_hash, locker) >= 0
