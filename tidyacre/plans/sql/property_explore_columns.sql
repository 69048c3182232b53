-- uses: property_acquire, counties
SELECT row_key, parcelid AS parcel_id, id, county, bedroomcnt AS bedrooms,
       bathroomcnt AS bathrooms, calculatedfinishedsquarefeet AS area,
       lotsizesquarefeet AS lot_size, yearbuilt AS year_built,
       structuretaxvaluedollarcnt AS tax_value, landtaxvaluedollarcnt, taxvaluedollarcnt,
       taxamount AS tax_amount, unitcnt AS unit_count, roomcnt AS room_count,
       assessmentyear AS assessment_year, latitude / 1e6 AS latitude, longitude / 1e6 AS longitude,
       rawcensustractandblock / 1e6 AS census_tract, regionidcity AS region_id_city,
       regionidcounty AS region_id_county, regionidzip AS zip_code,
       buildingqualitytypeid AS building_quality_id, propertyzoningdesc,
       censustractandblock AS census_tract_block, propertycountylandusecode,
       calculatedbathnbr AS calculated_bath_bed, finishedsquarefeet12 AS finished_liv_area,
       fullbathcnt AS full_bath_cnt, airconditioningtypeid, architecturalstyletypeid,
       buildingclasstypeid, heatingorsystemtypeid, storytypeid, typeconstructiontypeid,
       propertylandusetypeid AS prop_land_id, max_transactiondate AS transaction_date,
       logerror AS log_error, transactiondate, airconditioningdesc, architecturalstyledesc,
       buildingclassdesc, heatingorsystemdesc AS heating_desc, storydesc, typeconstructiondesc,
       propertylandusedesc AS property_desc,
       bedroomcnt + bathroomcnt AS bed_and_bath,
       CASE WHEN yearbuilt > 1878 AND yearbuilt <= 2019
            THEN greatest(1900, ceil((yearbuilt - 9) / 10) * 10)::BIGINT END AS year_built_binned,
       if(county = 'OC', 1, 0) AS county_oc,
       if(county = 'VC', 1, 0) AS county_vc,
       coalesce(yearbuilt > 1945, false) AS pw_build,
       if(yearbuilt > 1945, 1, 0)::BIGINT AS pw_build_encoded
FROM property_acquire LEFT JOIN counties USING (fips)
