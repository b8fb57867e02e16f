-- Per clock hour, the files that were first fetched in it and the pairs that it completed.
WITH arrivals AS (
    SELECT sim_hour, date_trunc('hour', make_timestamp(min(epoch_us(fetched_at)))) AS window_start
    FROM archive_files
    JOIN ${catalogue_files} USING (file_path)
    WHERE size_bytes > 0 AND fetched_at IS NOT NULL
    GROUP BY sim_hour, side
),
happenings AS (
    SELECT window_start, 'file' AS kind FROM arrivals
    UNION ALL
    SELECT max(window_start), 'pair' FROM arrivals GROUP BY sim_hour HAVING count(*) = 2
)
SELECT
    window_start,
    count(*) FILTER (kind = 'file') AS files_arrived,
    count(*) FILTER (kind = 'pair') AS pairs_ready
FROM happenings
GROUP BY window_start
