-- For every hour, side, variable and grid column, the well-formed slab that supplies its values.
SELECT sim_hour, side, var_name, col_id, first(slab_id ORDER BY written_at DESC, slab_id DESC) AS slab_id
FROM (SELECT *, unnest(range(first_col, first_col + n_cols)) AS col_id FROM ${slab_faults} WHERE fault IS NULL)
GROUP BY sim_hour, side, var_name, col_id
