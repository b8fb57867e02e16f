-- The variables of each side of a snapshot, with their numbers of levels.
SELECT
    if(pos < 556, 'mli', 'mlo') AS side,
    replace(regexp_replace(col_name, '_\d+$', ''), 'ptend_', 'state_') AS var_name,
    count(*) AS levels
FROM ${sample_columns}
GROUP BY ALL
