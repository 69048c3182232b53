-- uses: sales, property_features
SELECT feature, round(bin_label * if(feature = 'age_bin', 15, 10))::INT AS bin_no, bin_label,
       count(*) AS n_sales, count(DISTINCT parcelid) AS n_parcels,
       avg(logerror) AS mean_error, avg(abs(logerror)) AS mean_abs_error
FROM (SELECT * FROM sales JOIN property_features USING (parcelid))
     UNPIVOT (bin_label FOR feature IN (
         age_bin, acres_bin, sqft_bin, structure_dollar_sqft_bin, lot_dollar_sqft_bin))
WHERE logerror IS NOT NULL
GROUP BY ALL
