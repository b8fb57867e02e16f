-- How the first line of every file differs from the header that it must have.
SELECT
    file_name,
    kind,
    len(fields)::INTEGER AS n_fields,
    len([name FOR name IN expected IF NOT list_contains(fields, name)])::INTEGER AS n_missing,
    len([name FOR name IN fields IF NOT list_contains(expected, name)])::INTEGER AS n_unknown,
    (len(fields) - len(list_distinct(fields)))::INTEGER AS n_repeated,
    list_min(
        [i FOR i IN range(len(fields) + 1) IF fields[i + 1] IS DISTINCT FROM expected[i + 1]]
    )::INTEGER AS first_difference,
    fields = expected AS accepted,
    n_data_lines
FROM ${csv_fields}
JOIN (SELECT file_name, count(*) - 1 AS n_data_lines FROM csv_lines GROUP BY file_name) USING (file_name)
WHERE line_no = 1
