-- The modelling extract with its features, and the names of the columns that each row has filled.
-- uses: property_acquire, property_acquire_model, property_features
WITH featured AS (
    SELECT property_acquire_model.*, property_features.* EXCLUDE (parcelid)
    FROM property_acquire_model
    JOIN (SELECT row_key, parcelid FROM property_acquire) USING (row_key)
    JOIN property_features USING (parcelid)
), cells AS (
    UNPIVOT (SELECT row_key, COLUMNS(* EXCLUDE (row_key))::VARCHAR FROM featured)
    ON COLUMNS(* EXCLUDE (row_key)) INTO NAME column_name VALUE cell
)
SELECT *
FROM featured
JOIN (SELECT row_key, list(column_name) AS filled FROM cells GROUP BY row_key) USING (row_key)
