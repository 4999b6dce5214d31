WITH paused AS (
    SELECT *, epoch(block_time) - lag(epoch(block_time)) OVER (PARTITION BY locker ORDER BY event_id) AS pause
    FROM swaps JOIN blocks USING (block_number)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY locker ORDER BY event_id) AS session FROM paused
)
SELECT locker, min(block_time) AS session_start, max(block_time) AS session_end, count(*) AS swap_count,
       count(DISTINCT pool_key_hash) AS pool_count
FROM numbered
GROUP BY locker, session
