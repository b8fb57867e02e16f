-- The lines and cells below a right header that a strict cast would refuse.
WITH split_lines AS ${csv_fields},
data_lines AS (
    SELECT *, len(fields)::INTEGER AS n_fields
    FROM split_lines
    WHERE line_no > 1
        AND fields <> ['']
        AND file_name IN (SELECT file_name FROM split_lines WHERE line_no = 1 AND fields = expected)
),
cells AS (
    SELECT
        line_id,
        file_name,
        line_no,
        n_fields,
        unnest(range(n_fields))::INTEGER AS field_no,
        unnest(expected) AS col_name,
        unnest(fields) AS cell_text
    FROM data_lines
    WHERE n_fields = len(expected)
)
SELECT line_id, field_no, file_name, line_no, n_fields, 'not_a_number' AS reason, col_name, cell_text
FROM cells
WHERE field_no > 0
    AND NOT regexp_full_match(cell_text, '(?i)|[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
UNION ALL
SELECT line_id, 0, file_name, line_no, n_fields, 'field_count', NULL, NULL
FROM data_lines
WHERE n_fields <> len(expected)
