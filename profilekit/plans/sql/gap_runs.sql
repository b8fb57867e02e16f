-- Runs of hours that lack a file. The hours of a run have the same number of complete hours before them.
WITH hours AS (
    SELECT sim_hour, count(*) FILTER (status <> 'present') AS n_missing
    FROM ${file_status}
    GROUP BY sim_hour
)
SELECT
    min(sim_hour) AS first_hour,
    max(sim_hour) AS last_hour,
    count(*)::INTEGER AS n_hours,
    sum(n_missing)::INTEGER AS n_files_missing
FROM (SELECT *, sum((n_missing = 0)::INTEGER) OVER (ORDER BY sim_hour) AS n_complete FROM hours)
WHERE n_missing > 0
GROUP BY n_complete
