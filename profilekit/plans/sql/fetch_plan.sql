-- The catalogue in fetch order, with a place in the queue for every file that is not present.
SELECT
    file_path,
    sim_hour,
    side,
    (row_number() OVER (ORDER BY hour_index, side) - 1)::INTEGER AS fetch_order,
    status,
    CASE
        WHEN status <> 'present' THEN row_number() OVER (ORDER BY status = 'present', hour_index, side) - 1
    END::INTEGER AS queue_pos
FROM ${file_status}
