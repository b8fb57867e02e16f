-- Every snapshot file that the archive should hold.
WITH hours AS (
    SELECT
        (row_number() OVER (ORDER BY moment) - 1)::INTEGER AS hour_index,
        printf('%04d-%02d', year(moment), month(moment)) AS sim_month,
        printf('%s-%02d-%05d', sim_month, day(moment), 3600 * hour(moment)) AS sim_hour
    FROM range(TIMESTAMP '0003-01-01', TIMESTAMP '0009-02-01', INTERVAL 1 HOUR) AS moments(moment)
    WHERE NOT (month(moment) = 2 AND day(moment) = 29)
)
SELECT *, printf('train/%s/sim.%s.%s.nc', sim_month, side, sim_hour) AS file_path
FROM (SELECT *, unnest(['mli', 'mlo']) AS side FROM hours)
