WITH nets AS (
    SELECT pool_key_hash, tick, sum(net) AS net
    FROM (
        SELECT pool_key_hash, lower_bound AS tick, liquidity_delta AS net FROM position_updates
        UNION ALL SELECT pool_key_hash, upper_bound, -liquidity_delta FROM position_updates
    )
    GROUP BY pool_key_hash, tick
)
SELECT pool_key_hash, tick AS tick_start, lead(tick) OVER upward AS tick_end, sum(net) OVER upward AS liquidity
FROM nets
WHERE net <> 0
WINDOW upward AS (PARTITION BY pool_key_hash ORDER BY tick)
