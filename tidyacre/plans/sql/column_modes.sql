-- uses: roll_columns, roll_cells
WITH most_frequent AS (
    SELECT column_name, number, count(number) AS mode_count
    FROM roll_columns NATURAL LEFT JOIN roll_cells
    WHERE data_type = 'double'
    GROUP BY column_name, number
    QUALIFY mode_count = max(mode_count) OVER (PARTITION BY column_name)
)
SELECT column_name, min(number) AS mode_value, mode_count, count(number) AS n_tied
FROM most_frequent
GROUP BY ALL
