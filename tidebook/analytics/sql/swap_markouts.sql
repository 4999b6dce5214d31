WITH timed AS (
    SELECT event_id, pool_key_hash, tick_after::BIGINT AS tick, epoch(block_time)::BIGINT AS second
    FROM swaps JOIN blocks USING (block_number)
), prices AS (
    SELECT event_id, pool_key_hash, tick_after AS tick FROM swaps
    UNION ALL SELECT event_id, pool_key_hash, tick FROM pool_initializations
), closes AS (
    SELECT pool_key_hash, second, arg_max(tick, event_id) AS tick FROM timed GROUP BY ALL
), head AS (
    SELECT epoch(arg_max(block_time, block_number)) FROM blocks
)
SELECT s.event_id, s.pool_key_hash, p.tick AS tick_before, s.tick - p.tick AS impact_ticks,
       CASE WHEN s.second + 300 <= (FROM head) THEN soon.tick - s.tick END AS markout_5m,
       CASE WHEN s.second + 3600 <= (FROM head) THEN later.tick - s.tick END AS markout_1h
FROM timed s
ASOF LEFT JOIN prices p ON p.pool_key_hash = s.pool_key_hash AND p.event_id < s.event_id
ASOF JOIN closes soon ON soon.pool_key_hash = s.pool_key_hash AND soon.second <= s.second + 300
ASOF JOIN closes later ON later.pool_key_hash = s.pool_key_hash AND later.second <= s.second + 3600
