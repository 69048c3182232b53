-- uses: property_prep_explore
WITH measures AS (
    SELECT row_key, split, bedrooms, bathrooms, area, year_built, lot_size, latitude, longitude,
           bed_and_bath
    FROM property_prep_explore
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
