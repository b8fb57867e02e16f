-- The chunk, shard, place and split of every train row.
WITH numbered AS (
    SELECT
        row_id,
        sample_id,
        row_number() OVER (ORDER BY row_id) - 1 AS row_no,
        greatest(1, count(*) OVER () // 10) AS chunk_rows
    FROM train_rows
)
SELECT
    row_id,
    sample_id,
    row_no,
    CASE WHEN row_no < 10 * chunk_rows THEN row_no // chunk_rows END::INTEGER AS chunk,
    (10 * chunk + row_no % chunk_rows % 10)::INTEGER AS shard,
    CASE WHEN chunk IS NOT NULL THEN row_no % chunk_rows // 10 END AS idx,
    CASE WHEN chunk IS NULL THEN 'dropped' WHEN shard < 8 THEN 'valid' ELSE 'train' END AS split,
    row_no >= chunk_rows AS in_fit
FROM numbered
