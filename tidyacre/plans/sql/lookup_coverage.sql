WITH lookup_keys(lookup_name, code) AS (
    SELECT 'airconditioningtype', airconditioningtypeid FROM airconditioningtype
    UNION ALL SELECT 'architecturalstyletype', architecturalstyletypeid FROM architecturalstyletype
    UNION ALL SELECT 'buildingclasstype', buildingclasstypeid FROM buildingclasstype
    UNION ALL SELECT 'heatingorsystemtype', heatingorsystemtypeid FROM heatingorsystemtype
    UNION ALL SELECT 'storytype', storytypeid FROM storytype
    UNION ALL SELECT 'typeconstructiontype', typeconstructiontypeid FROM typeconstructiontype
    UNION ALL SELECT 'propertylandusetype', propertylandusetypeid FROM propertylandusetype
), used AS (
    SELECT parcelid, left(column_name, -2) AS lookup_name, code
    FROM properties_2017 UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid,
        heatingorsystemtypeid, storytypeid, typeconstructiontypeid, propertylandusetypeid))
)
SELECT lookup_name,
       count(parcelid) FILTER (used.code IS NULL) AS n_null,
       count(parcelid) FILTER (lookup_keys.code IS NOT NULL) AS n_matched,
       count(used.code) FILTER (lookup_keys.code IS NULL) AS n_unmatched,
       count(DISTINCT used.code) FILTER (lookup_keys.code IS NULL) AS n_unknown_codes,
       count(*) FILTER (parcelid IS NULL) AS n_unused_keys
FROM used FULL JOIN lookup_keys USING (lookup_name, code)
GROUP BY lookup_name
