WITH dated AS (
    SELECT *, max(transactiondate) OVER (PARTITION BY parcelid) AS max_transactiondate
    FROM predictions_2017
    WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
)
SELECT parcelid, max_transactiondate, count(*) AS n_sales,
       count(*) FILTER (transactiondate = max_transactiondate) AS n_on_last_date
FROM dated
GROUP BY ALL
