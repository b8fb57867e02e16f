-- Every shard record with its fault, or 'sound'.
SELECT
    *,
    CASE
        WHEN len(x) IS DISTINCT FROM 556 OR len(targets) IS DISTINCT FROM 368 THEN 'bad_length'
        WHEN len([number FOR number IN x || targets IF isfinite(number)]) < 924 THEN 'not_finite'
        ELSE 'sound'
    END AS verdict
FROM shard_records
