-- Every delivered line split into fields, beside the header fields that its kind of file must have.
WITH names AS (
    SELECT pos, col_name, unnest(['train', CASE WHEN pos < 556 THEN 'test' ELSE 'template' END]) AS kind
    FROM ${sample_columns}
),
kinds AS (
    SELECT kind, list_prepend('sample_id', list(col_name ORDER BY pos)) AS expected FROM names GROUP BY kind
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM csv_lines
)
SELECT
    line_id,
    file_name,
    line_no,
    kind,
    coalesce(expected, []) AS expected,
    string_split(
        regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', ''), ','
    ) AS fields
FROM numbered
LEFT JOIN kinds ON starts_with(file_name, kind || '/')
