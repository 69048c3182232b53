-- Merging points of weights a and b costs a * b / (a + b) times their squared distance.
-- uses: property_prep_explore
WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (county_vc = 1) AS n_vc,
           count(*) FILTER (county_oc = 1) AS n_oc,
           n_rows - n_vc - n_oc AS n_base
    FROM property_prep_explore
    WHERE split = 'train'
)
SELECT k, n_rows, n_vc, n_oc,
       CASE WHEN k = 1 AND n_rows > 0
                THEN (n_vc * (n_rows - n_vc) + n_oc * (n_rows - n_oc)) / n_rows
            WHEN k = 2 AND least(n_base, n_vc, n_oc) > 0
                THEN least(n_base * n_vc / (n_base + n_vc),
                           n_base * n_oc / (n_base + n_oc),
                           2 * n_vc * n_oc / (n_vc + n_oc))
            ELSE 0 END AS wcss
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS k FROM counts)
