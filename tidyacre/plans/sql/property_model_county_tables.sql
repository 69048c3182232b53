-- uses: property_prep_model, property_model_scaled
SELECT row_key, split, county, COLUMNS('_scaled$')
FROM property_model_scaled JOIN (SELECT row_key, county FROM property_prep_model) USING (row_key)
