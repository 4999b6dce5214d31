WITH messages AS (
    SELECT DISTINCT * EXCLUDE (logs),
           CASE WHEN msg_type = 'data' AND block_number IS NOT NULL AND block_time IS NOT NULL THEN 'block'
                WHEN msg_type = 'invalidate' AND cursor_order_key IS NOT NULL THEN 'rollback'
                ELSE 'ignore' END AS action,
           CASE action WHEN 'block' THEN block_number WHEN 'rollback' THEN cursor_order_key + 1 END AS cut
    FROM stream_messages
)
SELECT d.seq, d.block_number, coalesce(lower(d.block_hash), '0x' || repeat('0', 64)) AS block_hash, d.block_time,
       count(later.seq) = 0 AS live, min(later.seq) AS orphaned_by_seq
FROM messages d
LEFT JOIN messages later ON later.seq > d.seq AND later.cut <= d.block_number
WHERE d.action = 'block'
GROUP BY ALL
