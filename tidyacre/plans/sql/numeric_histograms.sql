-- uses: roll_cells
WITH ranges AS (
    SELECT column_name,
           min(number) - if(min(number) = max(number), 0.5, 0) AS low,
           max(number) + if(min(number) = max(number), 0.5, 0) AS high
    FROM roll_cells
    WHERE data_type = 'double'
    GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((10 * (number - low)) / (high - low)), 9)::INT AS bin_no,
           count(*) AS n
    FROM roll_cells JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin_no, low + bin_no * (high - low) / 10 AS bin_low,
       low + (bin_no + 1) * (high - low) / 10 AS bin_high, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (column_name, bin_no)
