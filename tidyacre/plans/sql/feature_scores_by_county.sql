-- uses: sold_homes, home_features
WITH complete AS (
    SELECT *
    FROM (SELECT unnest(['all', county]) AS segment, logerror, yearbuilt,
                 calculatedfinishedsquarefeet, bedroomcnt, bathroomcnt, latitude, longitude
          FROM sold_homes)
    WHERE COLUMNS(*) IS NOT NULL
), measured AS (
    SELECT segment, feature,
           count(*) AS n_sales,
           CASE WHEN n_sales >= 3 AND min(x) < max(x) AND min(logerror) < max(logerror)
                THEN corr(x, logerror) ** 2 END AS explained
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (segment, logerror)) INTO NAME feature VALUE x)
    GROUP BY segment, feature
)
SELECT segment, feature, n_sales,
       coalesce(explained / (1 - explained) * (n_sales - 2), 0) AS f_score,
       row_number() OVER (PARTITION BY segment ORDER BY f_score DESC, feature_no DESC) <= 3
           AS selected
FROM measured JOIN home_features USING (feature)
