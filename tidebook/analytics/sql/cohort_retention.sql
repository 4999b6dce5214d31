WITH mints AS (
    SELECT to_address AS wallet, DATE '1970-01-01' + (epoch(block_time)::BIGINT // 86400)::INT AS day
    FROM position_transfers JOIN blocks USING (block_number)
    WHERE from_address = '0x' || repeat('0', 40) AND to_address <> from_address
), cohorts AS (
    SELECT wallet, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM mints GROUP BY wallet
)
SELECT cohort_day, (day - cohort_day)::INT AS day_offset, cohort_size, count(DISTINCT wallet) AS active_wallets,
       count(*) AS mint_count, count(DISTINCT wallet) / cohort_size AS retention
FROM mints JOIN cohorts USING (wallet)
GROUP BY cohort_day, day, cohort_size
