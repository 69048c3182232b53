-- uses: roll
SELECT * REPLACE (nullif(propertyzoningdesc, '') AS propertyzoningdesc,
                  nullif(propertycountylandusecode, '') AS propertycountylandusecode)
FROM roll
