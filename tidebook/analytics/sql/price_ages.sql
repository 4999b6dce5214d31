SELECT pool_key_hash, kind, event_id, tick, block_time AS priced_at,
       ((SELECT epoch(max(block_time)) FROM blocks) - epoch(block_time))::BIGINT AS age_seconds
FROM (
    SELECT pool_key_hash, 'swap' AS kind, event_id, block_number, tick_after AS tick FROM swaps
    UNION ALL SELECT pool_key_hash, 'initialization', event_id, block_number, tick FROM pool_initializations
) JOIN blocks USING (block_number)
QUALIFY row_number() OVER (PARTITION BY pool_key_hash ORDER BY kind = 'swap' DESC, event_id DESC) = 1
