-- uses: described_roll
WITH encoded AS (
    SELECT parcelid, propertylandusedesc,
           (SELECT coalesce(list_sort(list_distinct(list(propertylandusedesc)))[2:], [])
            FROM described_roll) AS dummies
    FROM described_roll
)
SELECT parcelid, propertylandusedesc,
       CASE WHEN list_contains(dummies, propertylandusedesc)
            THEN 'propertylandusedesc_' || propertylandusedesc END AS hot_column,
       coalesce(array_to_string([if(d = propertylandusedesc, '1', '0') FOR d IN dummies], ''), '')
           AS indicators
FROM encoded
