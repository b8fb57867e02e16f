-- The sound validation records in batches of 4096, by shard and record_id.
WITH numbered AS (
    SELECT record_id, shard, row_number() OVER (ORDER BY shard, record_id) - 1 AS place
    FROM ${record_verdicts}
    WHERE verdict = 'sound' AND shard BETWEEN 0 AND 7
)
SELECT
    record_id,
    shard,
    place // 4096 AS batch_id,
    (place % 4096)::INTEGER AS batch_pos,
    count(*) OVER (PARTITION BY place // 4096)::INTEGER AS batch_rows
FROM numbered
