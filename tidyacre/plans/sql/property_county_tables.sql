-- uses: property_prep_explore
SELECT row_key, split || '_' || county AS table_name, split, county, parcel_id, log_error
FROM property_prep_explore
WHERE county IS NOT NULL
