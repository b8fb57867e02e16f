-- The hours of every month by which of their two files are present.
SELECT
    sim_month,
    count(*)::INTEGER AS hours_expected,
    count(*) FILTER (has_input AND has_output)::INTEGER AS hours_paired,
    count(*) FILTER (has_input AND NOT has_output)::INTEGER AS hours_input_only,
    count(*) FILTER (has_output AND NOT has_input)::INTEGER AS hours_output_only,
    count(*) FILTER (NOT has_input AND NOT has_output)::INTEGER AS hours_absent,
    bool_and(has_input AND has_output) AS ready
FROM (
    SELECT
        sim_month,
        bool_or(side = 'mli' AND status = 'present') AS has_input,
        bool_or(side = 'mlo' AND status = 'present') AS has_output
    FROM ${file_status}
    GROUP BY sim_month, sim_hour
)
GROUP BY sim_month
