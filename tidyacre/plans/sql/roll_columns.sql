-- The roll's columns with their positions and types.
SELECT column_name, (row_number() OVER ())::INT AS column_no,
       replace(lower(column_type), 'varchar', 'string') AS data_type
FROM (DESCRIBE properties_2017)
