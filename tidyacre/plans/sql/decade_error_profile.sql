-- uses: sold_homes
SELECT county, greatest(1900, ceil((yearbuilt - 9) / 10) * 10)::BIGINT AS year_built_binned,
       count(*) AS n_sales, avg(logerror) AS mean_error, stddev_samp(logerror) AS std_error,
       avg(abs(logerror)) AS mean_abs_error
FROM sold_homes
WHERE county IS NOT NULL AND logerror IS NOT NULL AND yearbuilt > 1878 AND yearbuilt <= 2019
GROUP BY ALL
