-- The records of every shard that is expected or occurs, by verdict.
SELECT
    shard,
    bool_or(listed IS NOT NULL) AS expected,
    count(verdict) AS n_records,
    count(*) FILTER (verdict = 'bad_length') AS n_bad_length,
    count(*) FILTER (verdict = 'not_finite') AS n_not_finite,
    count(*) FILTER (verdict = 'sound') AS n_sound
FROM ${record_verdicts}
FULL JOIN (SELECT DISTINCT shard, true AS listed FROM ${shard_lists}) USING (shard)
GROUP BY shard
