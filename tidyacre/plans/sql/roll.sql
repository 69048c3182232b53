-- The tax roll with NaN as null.
SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR NOT isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))
            THEN COLUMNS(*) END AS "\0"
FROM properties_2017
