WITH head AS (
    SELECT epoch(arg_max(block_time, block_number))::BIGINT FROM blocks
), spells AS (
    SELECT pool_key_hash, locker, salt, lower_bound, upper_bound, sum(liquidity_delta) OVER position_order > 0 AS is_open,
           epoch(block_time)::BIGINT AS since, coalesce(lead(since) OVER position_order, (FROM head)) AS until
    FROM position_updates JOIN blocks USING (block_number)
    WINDOW position_order AS (PARTITION BY pool_key_hash, locker, salt, lower_bound, upper_bound ORDER BY event_id)
), stays AS (
    SELECT pool_key_hash, tick, epoch(block_time)::BIGINT AS since,
           coalesce(lead(since) OVER (PARTITION BY pool_key_hash ORDER BY event_id), (FROM head)) AS until
    FROM (
        SELECT pool_key_hash, event_id, block_number, tick_after AS tick FROM swaps
        UNION ALL SELECT pool_key_hash, event_id, block_number, tick FROM pool_initializations
    ) JOIN blocks USING (block_number)
), measured AS (
    SELECT *, (
        SELECT sum(greatest(least(p.until, s.until) - greatest(p.since, s.since), 0))
        FROM stays s
        WHERE s.pool_key_hash = p.pool_key_hash AND p.lower_bound <= s.tick AND s.tick < p.upper_bound
    ) AS in_range
    FROM spells p
)
SELECT pool_key_hash, locker, salt, lower_bound, upper_bound,
       coalesce(sum(until - since) FILTER (is_open), 0)::BIGINT AS seconds_open,
       coalesce(sum(in_range) FILTER (is_open), 0)::BIGINT AS seconds_in_range
FROM measured
GROUP BY ALL
