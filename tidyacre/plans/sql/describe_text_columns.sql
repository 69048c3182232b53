WITH texts(column_name, text_value) AS (
    SELECT 'propertyzoningdesc', propertyzoningdesc FROM properties_2017
    UNION ALL SELECT 'propertycountylandusecode', propertycountylandusecode FROM properties_2017
    UNION ALL SELECT 'gender', gender FROM mall_customers
    UNION ALL SELECT 'place_name', place_name FROM places
    UNION ALL SELECT 'main_language', main_language FROM places
), counts AS (
    SELECT column_name, text_value, count(*) AS n
    FROM texts
    WHERE text_value IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_filled, count(n) AS n_distinct,
       first(text_value ORDER BY n DESC, text_value) AS top_value, max(n) AS top_count
FROM (VALUES ('properties_2017', 'propertyzoningdesc'),
             ('properties_2017', 'propertycountylandusecode'),
             ('mall_customers', 'gender'),
             ('places', 'place_name'),
             ('places', 'main_language')) AS described(table_name, column_name)
LEFT JOIN counts USING (column_name)
GROUP BY table_name, column_name
