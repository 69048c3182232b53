-- uses: sales
WITH measures AS (
    SELECT 'logerror' AS measure_name, count(logerror) AS n_values,
           quantile_cont(logerror, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS found
    FROM sales
    UNION ALL
    SELECT 'abs_logerror', count(logerror),
           quantile_cont(abs(logerror), [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])
    FROM sales
)
SELECT measure_name, unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile_no, n_values,
       unnest(found) AS quantile_value
FROM measures
