-- uses: sold_homes
WITH grouped AS (
    SELECT grouped_by, group_value, logerror
    FROM sold_homes UNPIVOT (group_value FOR grouped_by IN (bedroomcnt, bathroomcnt, fips))
    WHERE logerror IS NOT NULL
), boxes AS (
    SELECT grouped_by, group_value,
           quantile_cont(logerror, 0.25) AS q1,
           median(logerror) AS median_value,
           quantile_cont(logerror, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM grouped
    GROUP BY grouped_by, group_value
)
SELECT grouped_by, group_value, count(*) AS n_sales, q1, median_value, q3,
       least(q1, min(logerror) FILTER (logerror >= lower_fence)) AS whisker_low,
       greatest(q3, max(logerror) FILTER (logerror <= upper_fence)) AS whisker_high,
       count(*) FILTER (logerror < lower_fence OR logerror > upper_fence) AS n_outliers
FROM grouped JOIN boxes USING (grouped_by, group_value)
GROUP BY grouped_by, group_value, q1, median_value, q3
