-- uses: sales, residential_roll
WITH judged AS (
    SELECT parcelid,
           CASE WHEN parcelid IS NULL THEN 'no_parcel_id'
                WHEN transactiondate IS NULL THEN 'no_date'
                WHEN transactiondate < max(transactiondate) OVER (PARTITION BY parcelid)
                    THEN 'superseded'
                WHEN parcelid NOT IN (SELECT parcelid FROM properties_2017) THEN 'unknown_parcel'
                WHEN transactiondate > DATE '2017-12-31' THEN 'after_cutoff'
                WHEN parcelid NOT IN (SELECT parcelid FROM residential_roll) THEN 'not_residential'
                ELSE 'kept' END AS reason
    FROM sales
)
SELECT reason, count(*) AS n_sales, count(DISTINCT parcelid) AS n_parcels
FROM judged
GROUP BY reason
