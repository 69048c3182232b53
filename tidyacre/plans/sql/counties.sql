-- County labels by FIPS code.
SELECT * FROM (VALUES (6037, 'LA'), (6059, 'OC'), (6111, 'VC')) AS known(fips, county)
