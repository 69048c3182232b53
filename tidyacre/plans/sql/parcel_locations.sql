-- The parcels that have both coordinates, in degrees.
-- uses: roll
SELECT parcelid, fips, regionidcity, regionidzip, longitude / 1e6 AS x, latitude / 1e6 AS y
FROM roll
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
