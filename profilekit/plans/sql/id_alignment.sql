-- Where every sample_id stands in the template and the test table, and whether it has a prediction.
WITH in_template AS (
    SELECT sample_id, count(*) AS n_rows, min(place) AS template_pos
    FROM (SELECT sample_id, row_number() OVER (ORDER BY row_id) - 1 AS place FROM submission_template)
    GROUP BY sample_id
),
in_test AS (
    SELECT sample_id, count(*) AS n_rows, min(place) AS test_pos
    FROM (SELECT sample_id, row_number() OVER (ORDER BY row_id) - 1 AS place FROM test_rows)
    GROUP BY sample_id
),
predicted AS (
    SELECT sample_id, bool_or(len(pred) = 368 AND len([p FOR p IN pred IF isfinite(p)]) = 368) AS usable
    FROM test_outputs
    GROUP BY sample_id
)
SELECT
    sample_id,
    coalesce(in_template.n_rows, 0) AS n_template,
    coalesce(in_test.n_rows, 0) AS n_test,
    template_pos,
    test_pos,
    coalesce(usable, false) AS has_output,
    CASE
        WHEN n_template = 0 THEN 'not_in_template'
        WHEN n_test = 0 THEN 'not_in_test'
        WHEN n_template > 1 OR n_test > 1 THEN 'repeated'
        WHEN NOT has_output THEN 'no_output'
        WHEN template_pos <> test_pos THEN 'out_of_place'
        ELSE 'ok'
    END AS status
FROM in_template
FULL JOIN in_test USING (sample_id)
FULL JOIN predicted USING (sample_id)
WHERE sample_id IS NOT NULL
