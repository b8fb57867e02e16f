-- The records and batches of an epoch, for each training mode and split.
SELECT
    train_mode,
    split,
    count(DISTINCT shard)::INTEGER AS shards_listed,
    count(*) FILTER (record_id IS NULL)::INTEGER AS shards_empty,
    count(record_id) AS n_records,
    (n_records + 4095) // 4096 AS n_steps,
    (n_records - 4096 * greatest(n_steps - 1, 0))::INTEGER AS last_batch_rows
FROM ${shard_lists}
LEFT JOIN (SELECT shard, record_id FROM ${record_verdicts} WHERE verdict = 'sound') USING (shard)
GROUP BY train_mode, split
