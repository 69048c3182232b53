-- uses: property_prep_explore
SELECT county,
       count(*) AS prepared_rows,
       count(*) FILTER (split = 'train') AS train_rows,
       avg(log_error) FILTER (split = 'train') AS train_mean_error,
       avg(abs(log_error)) FILTER (split = 'train') AS train_mean_abs_error
FROM property_prep_explore
WHERE county IS NOT NULL
GROUP BY county
