-- A value lies at or below an interpolated tercile if it does so for the lower neighbour.
-- uses: property_model_trimmed, modelling_features, modelling_columns, counties, error_bands, draws
WITH ranked AS (
    SELECT *,
           rank() OVER (ORDER BY coalesce(structuretaxvaluedollarcnt, 0)) - 1 AS values_below,
           count(*) OVER () - 1 AS last_position
    FROM property_model_trimmed
), derived AS (
    SELECT row_key, county, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms,
           calculatedfinishedsquarefeet AS area, lotsizesquarefeet AS lot_size,
           yearbuilt AS year_built, coalesce(structuretaxvaluedollarcnt, 0) AS tax_value,
           landtaxvaluedollarcnt AS land_value, taxvaluedollarcnt AS total_tax,
           taxamount AS tax_amount, unitcnt AS unit_count, roomcnt AS room_count,
           assessmentyear AS assessment_year, latitude / 1e6 AS latitude,
           longitude / 1e6 AS longitude, rawcensustractandblock / 1e6 AS census_tract,
           trunc(regionidcity)::BIGINT AS region_id_city,
           coalesce(regionidcounty,
                    (SELECT regionidcounty FROM ranked GROUP BY 1
                     ORDER BY count(regionidcounty) DESC, 1 LIMIT 1)) AS region_id_county,
           trunc(coalesce(regionidzip,
                          (SELECT regionidzip FROM ranked GROUP BY 1
                           ORDER BY count(regionidzip) DESC, 1 LIMIT 1)))::BIGINT AS zip_code,
           propertylandusetypeid, max_transactiondate::TIMESTAMP AS transaction_date, logerror,
           propertylandusedesc AS property_desc, la, orange, ventura, age, age_bin, tax_rate, acres,
           acres_bin, sqft_bin, structure_dollar_per_sqft, structure_dollar_sqft_bin,
           land_dollar_per_sqft, lot_dollar_sqft_bin, bath_bed_ratio, cola,
           band AS logerror_bins,
           bedroomcnt + bathroomcnt AS bed_and_bath,
           CASE WHEN 3 * values_below <= last_position THEN 'Low'
                WHEN 3 * values_below <= 2 * last_position THEN 'Med'
                ELSE 'High' END AS tax_value_binned,
           (list_position(['Low', 'Med', 'High'], tax_value_binned) - 1)::BIGINT
               AS tax_value_encoded,
           coalesce(yearbuilt > 1945, false) AS pw_build,
           if(yearbuilt > 1945, 1, 0)::BIGINT AS pw_build_encoded,
           abs(logerror) AS abs_logerror
    FROM ranked
    LEFT JOIN counties USING (fips)
    LEFT JOIN error_bands ON logerror > band_low AND logerror <= band_high
), unfilled_gaps AS (
    SELECT row_key
    FROM (SELECT row_key, filled, unnest((SELECT kept FROM modelling_columns)) AS column_name
          FROM modelling_features)
    WHERE NOT list_contains(filled, column_name)
      AND column_name NOT IN ('unitcnt', 'yearbuilt', 'structuretaxvaluedollarcnt', 'regionidzip',
                              'regionidcounty')
), complete AS (
    SELECT *
    FROM derived ANTI JOIN unfilled_gaps USING (row_key)
    WHERE county IS NOT NULL AND logerror_bins IS NOT NULL
)
SELECT complete.*,
       CASE WHEN row_number() OVER (ORDER BY draw) <= (count(*) OVER () + 4) // 5 THEN 'test'
            WHEN row_number() OVER (ORDER BY draw DESC) <= count(*) OVER () * 4 // 5 * 7 // 10
                THEN 'train'
            ELSE 'validate' END AS split
FROM complete JOIN draws ON draws.id = row_key
