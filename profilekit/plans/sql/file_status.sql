-- Every catalogue file with what the fetch log says about it.
SELECT
    *,
    CASE
        WHEN file_path IN (SELECT file_path FROM archive_files WHERE size_bytes > 0) THEN 'present'
        WHEN file_path IN (SELECT file_path FROM archive_files) THEN 'failed'
        ELSE 'absent'
    END AS status
FROM ${catalogue_files}
