-- The columns that pruning keeps in the modelling preparation, as one list.
-- uses: modelling_features
SELECT list(column_name) AS kept
FROM (SELECT column_name
      FROM (SELECT unnest(filled) AS column_name FROM modelling_features WHERE len(filled) >= 24)
      GROUP BY column_name
      HAVING count(*) >= (SELECT round_even(count(*) / 2, 0) FROM modelling_features))
