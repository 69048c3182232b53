-- uses: property_acquire
SELECT * EXCLUDE (transactiondate, parcelid, id, heatingorsystemtypeid, propertyzoningdesc,
                  buildingqualitytypeid, censustractandblock, propertycountylandusecode,
                  calculatedbathnbr, finishedsquarefeet12, fullbathcnt, heatingorsystemdesc)
FROM property_acquire
