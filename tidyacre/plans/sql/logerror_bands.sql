-- uses: sales, error_bands
SELECT coalesce(band, 'none') AS band, count(*) AS n_sales,
       count(*) / (SELECT count(*) FROM sales) AS share, avg(abs(logerror)) AS mean_abs_error
FROM sales LEFT JOIN error_bands ON logerror > band_low AND logerror <= band_high
GROUP BY 1
