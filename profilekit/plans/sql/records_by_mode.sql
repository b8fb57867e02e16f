-- The sound records that each training mode uses.
SELECT train_mode, record_id, shard, if(shard < 100, 'table', 'grid') AS source, split
FROM ${record_verdicts}
JOIN ${shard_lists} USING (shard)
WHERE verdict = 'sound'
