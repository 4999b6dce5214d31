SELECT pool_key_hash, token0, token1, fee, event_id, delta0, delta1, tick_after, liquidity_after,
       count(*) OVER (PARTITION BY pool_key_hash) AS swap_count
FROM swaps JOIN pool_keys USING (pool_key_hash)
QUALIFY row_number() OVER (PARTITION BY pool_key_hash ORDER BY event_id DESC) = 1
