-- The 924 value columns, taken from the train table, with their positions and groups.
SELECT
    (ordinal_position - 3)::INTEGER AS pos,
    column_name AS col_name,
    CASE WHEN pos < 376 THEN pos // 60 ELSE 7 + (pos - 376) // 60 END AS grp
FROM information_schema.columns
WHERE table_name = 'train_rows' AND ordinal_position > 2
