-- Every line of the places CSV with its status and its unquoted fields.
WITH matched AS (
    SELECT line_no, raw_line,
           CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){4}')
                THEN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^,"]*),', 1) END AS raw
    FROM place_lines
), unquoted AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS texts FROM matched
), cleaned AS (
    SELECT *, [if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f) FOR f IN texts] AS fields
    FROM unquoted
)
SELECT line_no, fields,
       CASE WHEN coalesce(raw_line, '') IN ('', 'Name,Latitude,Longitude,Language') THEN 'skipped'
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[2], ' *[+-]?[0-9]+(\.[0-9]+)? *')
              OR NOT regexp_full_match(fields[3], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'bad_number'
            ELSE 'ok' END AS status
FROM cleaned
