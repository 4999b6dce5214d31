WITH compared AS (
    SELECT s.pool_key_hash, s.event_id, s.liquidity_after - coalesce(sum(u.liquidity_delta), 0) AS difference
    FROM swaps s
    LEFT JOIN position_updates u
        ON u.pool_key_hash = s.pool_key_hash AND u.event_id < s.event_id
        AND u.lower_bound <= s.tick_after AND s.tick_after < u.upper_bound
    GROUP BY s.pool_key_hash, s.event_id, s.liquidity_after
)
SELECT pool_key_hash, count(*) AS swap_count, count(*) FILTER (difference <> 0) AS mismatch_count,
       min(event_id) FILTER (difference <> 0) AS first_mismatch_event_id,
       first(difference ORDER BY event_id) FILTER (difference <> 0) AS first_difference,
       max(abs(difference)) AS max_abs_difference
FROM compared
GROUP BY pool_key_hash
