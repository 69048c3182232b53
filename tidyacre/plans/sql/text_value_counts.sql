SELECT column_name, text_value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, text_value)
           AS frequency_rank
FROM properties_2017
     UNPIVOT (text_value FOR column_name IN (propertyzoningdesc, propertycountylandusecode))
GROUP BY column_name, text_value
