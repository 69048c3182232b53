-- A value lies at or below an interpolated tercile if it does so for the lower neighbour.
-- uses: roll
WITH ranked AS (
    SELECT parcelid, coalesce(structuretaxvaluedollarcnt, 0) AS tax_value,
           3 * (rank() OVER (ORDER BY tax_value) - 1) AS thrice_below,
           count(*) OVER () - 1 AS last_position
    FROM roll
), numbered AS (
    SELECT *,
           (thrice_below > last_position)::BIGINT + (thrice_below > 2 * last_position)::BIGINT
               AS tax_value_encoded
    FROM ranked
)
SELECT parcelid, tax_value, ['Low', 'Med', 'High'][tax_value_encoded + 1] AS tax_value_binned,
       tax_value_encoded
FROM numbered
