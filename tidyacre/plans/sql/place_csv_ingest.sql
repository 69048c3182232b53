-- uses: place_fields
SELECT line_no, status, good[1] AS place_name, good[2]::DOUBLE AS latitude,
       good[3]::DOUBLE AS longitude, good[4] AS main_language
FROM (SELECT *, if(status = 'ok', fields, NULL) AS good FROM place_fields)
WHERE status <> 'skipped'
