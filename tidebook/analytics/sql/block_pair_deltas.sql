SELECT token0, token1, to_timestamp(epoch(block_time)::BIGINT // 3600 * 3600) AS hour, block_number,
       sum(delta0) AS delta0, sum(delta1) AS delta1, count(*) AS swap_count
FROM swaps JOIN pool_keys USING (pool_key_hash) JOIN blocks USING (block_number)
GROUP BY ALL
