-- A value's bin number is the number of edges below it, less one.
-- uses: roll
WITH measures AS (
    SELECT *,
           2017 - yearbuilt AS age,
           lotsizesquarefeet / 43560 AS acres,
           nullif(structuretaxvaluedollarcnt / calculatedfinishedsquarefeet, 'NaN'::DOUBLE)
               AS structure_dollar_per_sqft,
           nullif(landtaxvaluedollarcnt / lotsizesquarefeet, 'NaN'::DOUBLE) AS land_dollar_per_sqft
    FROM roll
), numbered AS (
    SELECT *,
           len([e FOR e IN [0, 5] || range(10, 141, 10) IF e < age]) - 1 AS age_no,
           len([e FOR e IN [0, 0.1, 0.15, 0.25, 0.5, 1, 5, 10, 20, 50, 200]
                IF e < acres]) - 1 AS acres_no,
           len([e FOR e IN [0, 800, 1000, 1250, 1500, 2000, 2500, 3000, 4000, 7000, 12000]
                IF e < calculatedfinishedsquarefeet]) - 1 AS sqft_no,
           len([e FOR e IN [0, 25, 50, 75, 100, 150, 200, 300, 500, 1000, 1500]
                IF e < structure_dollar_per_sqft]) - 1 AS structure_no,
           len([e FOR e IN [0, 1, 5, 20, 50, 100, 250, 500, 1000, 1500, 2000]
                IF e < land_dollar_per_sqft]) - 1 AS land_no
    FROM measures
)
SELECT parcelid,
       if(fips = 6037, 1, 0) AS la,
       if(fips = 6059, 1, 0) AS orange,
       if(fips = 6111, 1, 0) AS ventura,
       age,
       if(age_no BETWEEN 0 AND 14, (age_no * 1000 // 15) / 1000, NULL) AS age_bin,
       nullif(taxamount / taxvaluedollarcnt * 100, 'NaN'::DOUBLE) AS tax_rate,
       acres,
       if(acres_no BETWEEN 0 AND 9, acres_no / 10, NULL) AS acres_bin,
       if(sqft_no BETWEEN 0 AND 9, sqft_no / 10, NULL) AS sqft_bin,
       structure_dollar_per_sqft,
       if(structure_no BETWEEN 0 AND 9, structure_no / 10, NULL) AS structure_dollar_sqft_bin,
       land_dollar_per_sqft,
       if(land_no BETWEEN 0 AND 9, land_no / 10, NULL) AS lot_dollar_sqft_bin,
       nullif(bathroomcnt / bedroomcnt, 'NaN'::DOUBLE) AS bath_bed_ratio,
       if(regionidcity = 12447, 1, 0) AS cola
FROM numbered
