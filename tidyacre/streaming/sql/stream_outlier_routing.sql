-- uses: sales
WITH fences AS (
    SELECT quantile_cont(logerror, 0.25) AS q1,
           quantile_cont(logerror, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sales
    WHERE transactiondate <= DATE '2017-12-31'
)
SELECT row_key, logerror,
       CASE WHEN logerror IS NULL OR (SELECT q1 FROM fences) IS NULL THEN 'missing'
            WHEN logerror <= (SELECT lower_fence FROM fences) THEN 'low'
            WHEN logerror >= (SELECT upper_fence FROM fences) THEN 'high'
            ELSE 'kept' END AS route
FROM sales
