-- uses: property_table_info
SELECT column_name, n_rows - n_filled AS n_missing, n_missing / nullif(n_rows, 0) AS share_missing
FROM property_table_info
