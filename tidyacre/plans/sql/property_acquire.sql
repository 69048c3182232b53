-- uses: roll, residential_roll, latest_sale_per_parcel, property_lookup_descriptions
SELECT row_key, roll.*, transactiondate AS max_transactiondate, logerror, transactiondate,
       descriptions.* EXCLUDE (parcelid)
FROM latest_sale_per_parcel
JOIN roll USING (parcelid)
JOIN property_lookup_descriptions AS descriptions USING (parcelid)
WHERE parcelid IN (SELECT parcelid FROM residential_roll) AND transactiondate <= DATE '2017-12-31'
