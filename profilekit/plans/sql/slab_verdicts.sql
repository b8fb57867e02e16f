-- Every distinct slab as malformed, superseded or current.
SELECT
    slab_id,
    coalesce(fault, if(n_supplied IS NULL, 'superseded', 'current')) AS verdict,
    n_copies,
    coalesce(n_supplied, 0)::INTEGER AS n_current_cols
FROM ${slab_faults}
LEFT JOIN (SELECT slab_id, count(*) AS n_supplied FROM ${current_slabs} GROUP BY slab_id) USING (slab_id)
