-- uses: roll, roll_survivors
SELECT parcelid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, structuretaxvaluedollarcnt,
       taxamount, lotsizesquarefeet
FROM roll JOIN roll_survivors USING (parcelid)
WHERE steps_passed = 6
