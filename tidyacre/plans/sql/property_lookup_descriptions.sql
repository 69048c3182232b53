-- uses: described_roll
SELECT parcelid, airconditioningdesc, architecturalstyledesc, buildingclassdesc,
       heatingorsystemdesc, storydesc, typeconstructiondesc, propertylandusedesc
FROM described_roll
