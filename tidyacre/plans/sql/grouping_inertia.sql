-- uses: parcel_locations
WITH members AS (
    SELECT grouped_by, region,
           (x - avg(x) OVER own) ** 2 + (y - avg(y) OVER own) ** 2 AS to_own,
           (x - avg(x) OVER overall) ** 2 + (y - avg(y) OVER overall) ** 2 AS to_overall
    FROM parcel_locations UNPIVOT (region FOR grouped_by IN (fips, regionidcity, regionidzip))
    WINDOW own AS (PARTITION BY grouped_by, region), overall AS (PARTITION BY grouped_by)
)
SELECT grouped_by, count(region) AS n_parcels, count(DISTINCT region) AS n_groups,
       coalesce(sum(to_own), 0) AS wcss, coalesce(sum(to_overall), 0) AS total_ss
FROM (VALUES ('fips'), ('regionidcity'), ('regionidzip')) AS groupings(grouped_by)
LEFT JOIN members USING (grouped_by)
GROUP BY grouped_by
