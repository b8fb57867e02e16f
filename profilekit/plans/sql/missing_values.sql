-- The cells of every train and test column by kind, with the range of the finite ones.
WITH cells AS (
    SELECT 'train' AS source, col_name, cell
    FROM train_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS(* EXCLUDE (row_id, sample_id))))
    UNION ALL
    SELECT 'test', col_name, cell
    FROM test_rows UNPIVOT INCLUDE NULLS (cell FOR col_name IN (COLUMNS(* EXCLUDE (row_id, sample_id))))
),
audited AS (
    SELECT unnest(if(pos < 556, ['train', 'test'], ['train'])) AS source, pos, col_name
    FROM ${sample_columns}
)
SELECT
    audited.source,
    pos,
    audited.col_name,
    count(cells.col_name) - count(cell) AS n_null,
    count(*) FILTER (isnan(cell)) AS n_nan,
    count(*) FILTER (isinf(cell)) AS n_infinite,
    count(*) FILTER (isfinite(cell)) AS n_finite,
    min(cell) FILTER (isfinite(cell)) AS min_value,
    max(cell) FILTER (isfinite(cell)) AS max_value
FROM audited
LEFT JOIN cells USING (source, col_name)
GROUP BY ALL
