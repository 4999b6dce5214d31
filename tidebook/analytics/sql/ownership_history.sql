SELECT event_id AS from_event_id, emitter, token_id, to_address AS holder, block_time AS from_time,
       lead(event_id) OVER token_order AS to_event_id, lead(block_time) OVER token_order AS to_time,
       lead(if(to_address = '0x' || repeat('0', 40), 'burn', 'transfer')) OVER token_order AS ended_by,
       coalesce(lead(from_address) OVER token_order <> to_address, false) AS has_gap
FROM position_transfers JOIN blocks USING (block_number)
WINDOW token_order AS (PARTITION BY emitter, token_id ORDER BY event_id)
QUALIFY to_address <> '0x' || repeat('0', 40)
