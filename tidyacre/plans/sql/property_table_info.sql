-- uses: roll_columns, roll_cells
SELECT column_name, column_no, data_type, count(parcel) AS n_filled,
       (SELECT count(*) FROM properties_2017) AS n_rows,
       (SELECT count(*) FROM roll_columns)::INT AS n_columns
FROM roll_columns NATURAL LEFT JOIN roll_cells
GROUP BY column_name, column_no, data_type
