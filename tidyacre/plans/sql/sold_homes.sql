-- Every sale with its parcel and county.
-- uses: roll, sales, counties
SELECT * FROM sales JOIN roll USING (parcelid) LEFT JOIN counties USING (fips)
