-- The shards that each training mode trains and validates on.
SELECT train_mode, split, unnest(shards)::INTEGER AS shard
FROM (
    SELECT unnest(['table', '12files', 'additional']) AS train_mode, 'valid' AS split, range(8) AS shards
    UNION ALL
    SELECT 'table', 'train', range(8, 100)
    UNION ALL
    SELECT '12files', 'train', range(8, 20)
    UNION ALL
    SELECT 'additional', 'train', range(8, 28) || [n FOR n IN range(301, 903) IF n % 100 BETWEEN 1 AND 24]
)
