-- uses: property_prep_model
WITH measures AS (
    SELECT *
    FROM (SELECT row_key, split, bedrooms, bathrooms, area, year_built, lot_size, latitude,
                 longitude, zip_code, bed_and_bath, assessment_year, tax_value, room_count,
                 unit_count, tax_rate, land_dollar_per_sqft, census_tract, age_bin
          FROM property_prep_model)
    WHERE NOT coalesce(isinf(COLUMNS(* EXCLUDE (row_key, split))::DOUBLE), false)
), scaled AS (
    SELECT row_key,
           (COLUMNS(* EXCLUDE (row_key, split))
                - min(COLUMNS(* EXCLUDE (row_key, split))) FILTER (split = 'train') OVER ())
           / coalesce(nullif(
                 max(COLUMNS(* EXCLUDE (row_key, split))) FILTER (split = 'train') OVER ()
                 - min(COLUMNS(* EXCLUDE (row_key, split))) FILTER (split = 'train') OVER (), 0), 1)
           AS "\0_scaled"
    FROM measures
)
SELECT * FROM measures JOIN scaled USING (row_key)
