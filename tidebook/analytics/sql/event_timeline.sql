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
SELECT event_id, table_name, block_number, block_time, transaction_index, event_index, transaction_hash, emitter,
       count(*) OVER (PARTITION BY transaction_hash) AS transaction_events,
       row_number() OVER (PARTITION BY transaction_hash ORDER BY event_id) AS place_in_transaction
FROM facts JOIN blocks USING (block_number)
