-- uses: property_prep_explore
WITH complete AS (
    SELECT *
    FROM (SELECT log_error, year_built, area, bedrooms, bathrooms, latitude, longitude
          FROM property_prep_explore WHERE split = 'train')
    WHERE COLUMNS(*) IS NOT NULL
), measured AS (
    SELECT feature,
           count(*) AS n_rows,
           CASE WHEN n_rows >= 3 AND min(x) < max(x) AND min(log_error) < max(log_error)
                THEN corr(x, log_error) ** 2 END AS explained
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (log_error)) INTO NAME feature VALUE x)
    GROUP BY feature
)
SELECT feature, feature_no, coalesce(n_rows, 0) AS n_rows,
       coalesce(explained / (1 - explained) * (n_rows - 2), 0) AS f_score,
       row_number() OVER (ORDER BY f_score DESC, feature_no DESC) <= 3 AS selected
FROM (VALUES ('year_built', 1), ('area', 2), ('bedrooms', 3), ('bathrooms', 4), ('latitude', 5),
             ('longitude', 6)) AS features(feature, feature_no)
LEFT JOIN measured USING (feature)
