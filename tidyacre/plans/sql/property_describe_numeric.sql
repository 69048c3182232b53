-- uses: roll_columns, roll_cells
SELECT column_name, count(number) AS n_filled, avg(number) AS mean_value,
       stddev_samp(number) AS std_value, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1, median(number) AS median_value,
       quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM roll_columns NATURAL LEFT JOIN roll_cells
WHERE data_type <> 'string'
GROUP BY column_name
