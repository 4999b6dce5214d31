WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY pool_key_hash ORDER BY event_id) AS place FROM swaps)
SELECT v.event_id AS victim_event_id, f.event_id AS front_event_id, b.event_id AS back_event_id, v.pool_key_hash,
       f.locker AS attacker, v.locker AS victim, -(f.delta0 + b.delta0) AS profit0, -(f.delta1 + b.delta1) AS profit1
FROM numbered v
JOIN numbered f ON f.pool_key_hash = v.pool_key_hash AND f.place = v.place - 1
JOIN numbered b ON b.pool_key_hash = v.pool_key_hash AND b.place = v.place + 1
WHERE f.block_number = b.block_number
    AND list_unique([f.transaction_hash, v.transaction_hash, b.transaction_hash]) = 3
    AND f.locker = b.locker AND f.locker <> v.locker
    AND v.delta0 <> 0 AND sign(f.delta0) = sign(v.delta0) AND sign(b.delta0) = -sign(v.delta0)
