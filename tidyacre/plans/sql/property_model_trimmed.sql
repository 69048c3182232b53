-- uses: modelling_features, modelling_columns, modelling_survivors
WITH trimmed AS (
    SELECT * EXCLUDE (filled, airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid,
                      storytypeid, typeconstructiontypeid, airconditioningdesc,
                      architecturalstyledesc, buildingclassdesc, storydesc, typeconstructiondesc)
    FROM modelling_features
    WHERE row_key IN (SELECT row_key FROM modelling_survivors WHERE steps_passed = 7)
), single_units AS (
    SELECT * REPLACE (1::DOUBLE AS unitcnt)
    FROM trimmed
    WHERE 1 = coalesce(unitcnt, (SELECT unitcnt FROM trimmed GROUP BY unitcnt
                                 ORDER BY count(unitcnt) DESC, unitcnt LIMIT 1))
), dated AS (
    SELECT * REPLACE (
               coalesce(yearbuilt, (SELECT yearbuilt FROM single_units GROUP BY yearbuilt
                                    ORDER BY count(yearbuilt) DESC, yearbuilt LIMIT 1))
               AS yearbuilt),
           (SELECT kept FROM modelling_columns) AS kept
    FROM single_units
)
SELECT row_key,
       CASE WHEN list_contains(kept, alias(COLUMNS(* EXCLUDE (row_key, kept))))
            THEN COLUMNS(* EXCLUDE (row_key, kept)) END AS "\0"
FROM dated
