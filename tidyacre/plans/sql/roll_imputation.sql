-- uses: roll, column_modes
WITH with_fills AS (
    SELECT *, (SELECT map(list(column_name), list(mode_value)) FROM column_modes) AS usual FROM roll
), filled AS (
    SELECT parcelid,
           coalesce(unitcnt, usual['unitcnt']) AS unitcnt,
           coalesce(yearbuilt, usual['yearbuilt']) AS yearbuilt,
           coalesce(regionidzip, usual['regionidzip']) AS regionidzip,
           coalesce(regionidcounty, usual['regionidcounty']) AS regionidcounty,
           coalesce(structuretaxvaluedollarcnt, 0) AS structuretaxvaluedollarcnt,
           list_count([unitcnt, yearbuilt, regionidzip, regionidcounty, structuretaxvaluedollarcnt])
               AS filled_before
    FROM with_fills
)
SELECT * EXCLUDE (filled_before),
       (list_count([unitcnt, yearbuilt, regionidzip, regionidcounty, structuretaxvaluedollarcnt])
           - filled_before)::INT AS n_imputed
FROM filled
