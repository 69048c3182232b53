-- uses: parcel_locations
WITH centres AS (
    SELECT regionidzip AS zip, avg(x) AS x, avg(y) AS y
    FROM parcel_locations
    WHERE regionidzip IS NOT NULL
    GROUP BY zip
)
SELECT parcelid, regionidzip,
       list_min([[(x - c.x) * (x - c.x) + (y - c.y) * (y - c.y), c.zip] FOR c IN known])[2]
           AS nearest_zip,
       coalesce(nearest_zip = regionidzip, false) AS agrees
FROM (SELECT *, (SELECT list(centres) FROM centres) AS known FROM parcel_locations)
