WITH turnovers AS (
    SELECT token0 AS token, pool_key_hash, sum(abs(delta0)) AS turnover
    FROM swaps JOIN pool_keys USING (pool_key_hash) GROUP BY ALL
    UNION ALL
    SELECT token1, pool_key_hash, sum(abs(delta1)) FROM swaps JOIN pool_keys USING (pool_key_hash) GROUP BY ALL
)
SELECT token, row_number() OVER (PARTITION BY token ORDER BY turnover DESC, pool_key_hash)::INT AS pool_rank,
       pool_key_hash, turnover, turnover::DOUBLE / sum(turnover::DOUBLE) OVER (PARTITION BY token) AS share
FROM turnovers
WHERE turnover > 0
QUALIFY pool_rank <= 5
