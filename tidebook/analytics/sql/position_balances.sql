WITH movements AS (
    SELECT pool_key_hash, locker, salt, lower_bound, upper_bound, event_id, liquidity_delta, delta0, delta1,
           0 AS fees0, 0 AS fees1
    FROM position_updates
    UNION ALL
    SELECT pool_key_hash, owner, salt, lower_bound, upper_bound, event_id, 0, 0, 0, delta0, delta1
    FROM position_fees_collected
)
SELECT pool_key_hash, locker, salt, lower_bound, upper_bound, sum(liquidity_delta) AS liquidity,
       sum(greatest(delta0, 0)) AS deposited0, sum(greatest(delta1, 0)) AS deposited1,
       -sum(least(delta0, 0)) AS withdrawn0, -sum(least(delta1, 0)) AS withdrawn1,
       sum(fees0) AS fees0, sum(fees1) AS fees1, max(event_id) AS last_event_id,
       (SELECT arg_max(to_address, t.event_id) FROM position_transfers t WHERE emitter = locker AND token_id = salt)
           AS holder
FROM movements
GROUP BY pool_key_hash, locker, salt, lower_bound, upper_bound
