-- Every distinct slab with the first thing that is wrong with it, if any.
SELECT
    slab_id,
    sim_hour,
    side,
    var_name,
    first_col,
    n_cols,
    written_at,
    CASE
        WHEN sim_hour IS NULL THEN 'bad_path'
        WHEN levels IS NULL THEN 'bad_variable'
        WHEN (first_col >= 0 AND n_cols >= 1 AND first_col::BIGINT + n_cols <= 384) IS NOT TRUE
            THEN 'bad_columns'
        WHEN len(vals) IS DISTINCT FROM levels * n_cols THEN 'bad_length'
    END AS fault,
    count(*) AS n_copies
FROM snapshot_slabs
LEFT JOIN ${catalogue_files} ON file_path = folder || '/' || file_name
LEFT JOIN ${snapshot_variables} USING (side, var_name)
GROUP BY ALL
