SELECT pool_key_hash, tick, sum(net) AS net_liquidity_delta_diff, sum(liquidity_delta) AS total_liquidity_on_tick
FROM (
    SELECT pool_key_hash, lower_bound AS tick, liquidity_delta AS net, liquidity_delta FROM position_updates
    UNION ALL SELECT pool_key_hash, upper_bound, -liquidity_delta, liquidity_delta FROM position_updates
)
GROUP BY pool_key_hash, tick
HAVING sum(net) <> 0
