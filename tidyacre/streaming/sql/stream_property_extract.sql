-- uses: property_acquire
SELECT row_key, parcelid, transactiondate, logerror, fips, propertylandusedesc, heatingorsystemdesc
FROM property_acquire
