-- uses: place_fields
SELECT status, count(*) AS n_lines,
       count(*) FILTER (status = 'ok' AND fields[2] IS NOT NULL AND fields[3] IS NOT NULL)
           AS n_located,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM place_fields
GROUP BY status
