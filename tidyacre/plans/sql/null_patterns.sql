-- uses: roll_cells
SELECT array_to_string([if(list_contains(filled, i), '0', '1') FOR i IN range(1, 36)], '')
           AS null_pattern,
       (35 - len(filled))::INT AS n_missing,
       count(*) AS n_rows
FROM (SELECT list(column_no) AS filled FROM roll_cells GROUP BY parcel)
GROUP BY ALL
