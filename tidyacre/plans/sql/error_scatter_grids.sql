-- uses: sold_homes
SELECT feature, coalesce(county, 'other') AS county, floor(x / width::DOUBLE)::BIGINT AS x_cell,
       floor(logerror * 50)::BIGINT AS y_cell, count(*) AS n_sales
FROM sold_homes UNPIVOT (x FOR feature IN (
    bedroomcnt, bathroomcnt, yearbuilt, structuretaxvaluedollarcnt, calculatedfinishedsquarefeet))
JOIN (VALUES ('bedroomcnt', 1), ('bathroomcnt', 0.5), ('yearbuilt', 10),
             ('structuretaxvaluedollarcnt', 25000), ('calculatedfinishedsquarefeet', 250))
     AS widths(feature, width) USING (feature)
WHERE logerror IS NOT NULL
GROUP BY ALL
