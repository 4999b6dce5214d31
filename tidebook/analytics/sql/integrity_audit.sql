WITH facts AS (
    SELECT 'swaps' AS table_name, * FROM swaps
    UNION ALL BY NAME SELECT 'pool_initializations' AS table_name, * FROM pool_initializations
    UNION ALL BY NAME SELECT 'position_updates' AS table_name, * FROM position_updates
    UNION ALL BY NAME SELECT 'position_fees_collected' AS table_name, * FROM position_fees_collected
    UNION ALL BY NAME SELECT 'fees_accumulated' AS table_name, * FROM fees_accumulated
    UNION ALL BY NAME SELECT 'position_transfers' AS table_name, * FROM position_transfers
    UNION ALL BY NAME SELECT 'twamm_order_updates' AS table_name, * FROM twamm_order_updates
    UNION ALL BY NAME SELECT 'twamm_virtual_order_executions' AS table_name, * FROM twamm_virtual_order_executions
    UNION ALL BY NAME SELECT 'oracle_snapshots' AS table_name, * FROM oracle_snapshots
)
SELECT 'duplicate_event_id' AS check_name, count(*) AS checked, count(*) FILTER (copies > 1) AS violations
FROM (SELECT count(*) OVER (PARTITION BY event_id) AS copies FROM facts)
UNION ALL
SELECT 'missing_block', count(*), count(*) FILTER (block_number NOT IN (SELECT block_number FROM blocks)) FROM facts
UNION ALL
SELECT 'missing_pool', count(*), count(*) FILTER (pool_key_hash NOT IN (SELECT pool_key_hash FROM pool_keys))
FROM facts WHERE pool_key_hash IS NOT NULL
UNION ALL
SELECT 'time_reversal', count(*), count(*) FILTER (block_time < previous)
FROM (SELECT block_time, lag(block_time) OVER (ORDER BY block_number) AS previous FROM blocks)
UNION ALL
SELECT 'uninitialized_pool', count(*),
       count(*) FILTER (pool_key_hash NOT IN (SELECT pool_key_hash FROM pool_initializations))
FROM pool_keys
UNION ALL
SELECT 'negative_position', count(DISTINCT position_key), count(DISTINCT position_key) FILTER (liquidity < 0)
FROM (
    SELECT concat_ws('/', pool_key_hash, locker, salt, lower_bound, upper_bound) AS position_key,
           sum(liquidity_delta) OVER (PARTITION BY position_key ORDER BY event_id) AS liquidity
    FROM position_updates
)
UNION ALL
SELECT 'transfer_gap', count(*), count(*) FILTER (from_address <> coalesce(holder, '0x' || repeat('0', 40)))
FROM (SELECT *, lag(to_address) OVER (PARTITION BY emitter, token_id ORDER BY event_id) AS holder FROM position_transfers)
