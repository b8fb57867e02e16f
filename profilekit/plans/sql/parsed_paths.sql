-- Every logged path with the side and time in its name.
WITH logged AS (
    SELECT
        file_path,
        count(*) AS n_log_rows,
        regexp_extract(
            file_path,
            '^train/\d{4}-\d{2}/sim\.(mli|mlo)\.(\d{4})-(\d{2})-(\d{2})-(\d{5})\.nc$',
            ['side', 'year_no', 'month_no', 'day_no', 'second_no']
        ) AS parts
    FROM archive_files
    GROUP BY file_path
)
SELECT
    file_path,
    nullif(parts.side, '') AS side,
    TRY_CAST(parts.year_no AS INTEGER) AS year_no,
    TRY_CAST(parts.month_no AS INTEGER) AS month_no,
    TRY_CAST(parts.day_no AS INTEGER) AS day_no,
    TRY_CAST(parts.second_no AS INTEGER) AS second_no,
    hour_index,
    n_log_rows
FROM logged
LEFT JOIN ${catalogue_files} USING (file_path)
