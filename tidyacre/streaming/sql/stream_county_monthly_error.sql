-- uses: sold_homes
SELECT county, date_trunc('month', transactiondate)::DATE AS sale_month, count(*) AS n_sales,
       count(logerror) AS n_errors, avg(logerror) AS mean_error,
       avg(abs(logerror)) AS mean_abs_error
FROM sold_homes
WHERE county IS NOT NULL AND transactiondate IS NOT NULL
GROUP BY ALL
