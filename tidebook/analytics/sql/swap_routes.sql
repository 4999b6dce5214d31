WITH hops AS (
    SELECT transaction_hash, event_id, pool_key_hash,
           if(delta0 >= 0, token0, token1) AS paid_token, if(delta0 >= 0, delta0, delta1) AS paid,
           if(delta0 >= 0, token1, token0) AS taken_token, -if(delta0 >= 0, delta1, delta0) AS taken,
           paid_token <> lag(taken_token) OVER (PARTITION BY transaction_hash ORDER BY event_id) AS breaks
    FROM swaps JOIN pool_keys USING (pool_key_hash)
)
SELECT transaction_hash, count(*) AS hop_count, list(pool_key_hash ORDER BY event_id) AS pools,
       first(paid_token ORDER BY event_id) AS token_in, first(paid ORDER BY event_id) AS amount_in,
       last(taken_token ORDER BY event_id) AS token_out, last(taken ORDER BY event_id) AS amount_out,
       CASE WHEN hop_count = 1 THEN 'single' WHEN bool_or(breaks) THEN 'mixed'
            WHEN token_in = token_out THEN 'cycle' ELSE 'path' END AS shape
FROM hops
GROUP BY transaction_hash
