-- uses: sold_homes
SELECT county, floor(longitude / 10000)::BIGINT AS x_cell,
       floor(latitude / 10000)::BIGINT AS y_cell,
       count(*) AS n_sales, avg(abs(logerror)) AS mean_abs_error,
       max(abs(logerror)) AS max_abs_error
FROM sold_homes
WHERE COLUMNS(['county', 'longitude', 'latitude', 'logerror']) IS NOT NULL
GROUP BY ALL
