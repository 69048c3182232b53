-- uses: roll_columns, roll_cells
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY parcel) >= 18 AS row_kept FROM roll_cells
), counts AS (
    SELECT column_name, count(parcel) AS filled_before,
           count(parcel) FILTER (row_kept) AS filled_after,
           (SELECT round_even(count(*) / 2, 0)::BIGINT FROM properties_2017) AS filled_required
    FROM roll_columns NATURAL LEFT JOIN cells
    GROUP BY column_name
)
SELECT *, filled_after >= filled_required AS kept,
       (SELECT count(DISTINCT parcel) FROM cells WHERE row_kept) AS rows_kept
FROM counts
