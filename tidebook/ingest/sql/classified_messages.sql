WITH messages AS (
    SELECT DISTINCT * EXCLUDE (logs),
           CASE WHEN msg_type = 'data' AND block_number IS NOT NULL AND block_time IS NOT NULL THEN 'block'
                WHEN msg_type = 'invalidate' AND cursor_order_key IS NOT NULL THEN 'rollback'
                ELSE 'ignore' END AS action,
           CASE action WHEN 'block' THEN block_number WHEN 'rollback' THEN cursor_order_key + 1 END AS cut
    FROM stream_messages
)
SELECT seq, msg_type, action, cut,
       last_value(if(action = 'ignore', NULL, cursor_order_key) IGNORE NULLS) OVER (ORDER BY seq) AS cursor_after
FROM messages
