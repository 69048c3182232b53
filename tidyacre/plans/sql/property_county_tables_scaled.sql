-- uses: property_prep_explore, property_explore_scaled
SELECT row_key, split, county, COLUMNS('_scaled$')
FROM property_explore_scaled
JOIN (SELECT row_key, county FROM property_prep_explore) USING (row_key)
WHERE county IS NOT NULL
