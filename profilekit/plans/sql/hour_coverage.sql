-- Per hour, the grid columns that have all their variables, and the variables that some column lacks.
WITH supplied AS ${current_slabs},
hours AS (
    SELECT
        sim_hour,
        count(*)::INTEGER AS cols_seen,
        count(*) FILTER (n_inputs = 25)::INTEGER AS cols_with_inputs,
        count(*) FILTER (n_outputs = 14)::INTEGER AS cols_with_outputs,
        count(*) FILTER (n_inputs = 25 AND n_outputs = 14)::INTEGER AS cols_complete
    FROM (
        SELECT sim_hour, count(*) FILTER (side = 'mli') AS n_inputs, count(*) FILTER (side = 'mlo') AS n_outputs
        FROM supplied
        GROUP BY sim_hour, col_id
    )
    GROUP BY sim_hour
),
needed AS (
    SELECT *, unnest((SELECT list(side || ':' || var_name) FROM ${snapshot_variables})) AS label FROM hours
),
covered AS (
    SELECT sim_hour, side || ':' || var_name AS label, count(*) AS n_cols FROM supplied GROUP BY ALL
)
SELECT
    sim_hour,
    cols_seen,
    cols_with_inputs,
    cols_with_outputs,
    cols_complete,
    coalesce(string_agg(label, ',' ORDER BY label) FILTER (n_cols IS DISTINCT FROM cols_seen), '') AS lacking
FROM needed
LEFT JOIN covered USING (sim_hour, label)
GROUP BY ALL
