SELECT pool_key_hash, max(snapshot_block_timestamp) AS last_snapshot_block_timestamp
FROM pool_keys
JOIN oracle_snapshots ON extension = emitter AND token1 = token
GROUP BY pool_key_hash
