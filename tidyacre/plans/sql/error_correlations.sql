-- uses: sold_homes, home_features
WITH ranked AS (
    SELECT feature, x, logerror,
           rank() OVER (PARTITION BY feature ORDER BY x)
               + count(*) OVER (PARTITION BY feature, x) / 2 AS x_rank,
           rank() OVER (PARTITION BY feature ORDER BY logerror)
               + count(*) OVER (PARTITION BY feature, logerror) / 2 AS error_rank
    FROM sold_homes UNPIVOT (x FOR feature IN (
        yearbuilt, calculatedfinishedsquarefeet, bedroomcnt, bathroomcnt, latitude, longitude))
    WHERE logerror IS NOT NULL
)
SELECT feature, count(x) AS n_sales,
       if(min(x) < max(x) AND min(logerror) < max(logerror), corr(x, logerror), NULL) AS pearson_r,
       if(pearson_r IS NULL, NULL, corr(x_rank, error_rank)) AS spearman_r
FROM home_features LEFT JOIN ranked USING (feature)
GROUP BY feature
