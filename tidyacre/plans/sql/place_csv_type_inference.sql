-- uses: place_fields
WITH kinds AS (
    SELECT line_set, column_name,
           CASE WHEN field IS NULL THEN 'missing'
                WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN 'integer'
                WHEN regexp_full_match(field, ' *[+-]?[0-9]+\.[0-9]+ *') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM (SELECT line_set, unnest(fields) AS field,
                 unnest(['place_name', 'latitude', 'longitude', 'main_language']) AS column_name
          FROM place_fields
          JOIN (VALUES ('accepted', 'ok'), ('well_shaped', 'ok'), ('well_shaped', 'bad_number'))
               AS line_sets(line_set, status) USING (status))
), wanted AS (
    SELECT line_set, unnest(['place_name', 'latitude', 'longitude', 'main_language']) AS column_name
    FROM (VALUES ('accepted'), ('well_shaped')) AS line_sets(line_set)
)
SELECT line_set, column_name,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 OR n_missing = count(kind) THEN 'string'
            WHEN n_decimal > 0 THEN 'double'
            ELSE 'bigint' END AS inferred_type
FROM wanted LEFT JOIN kinds USING (line_set, column_name)
GROUP BY line_set, column_name
