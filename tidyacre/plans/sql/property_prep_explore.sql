-- uses: property_explore_columns, exploration_survivors, draws
WITH trimmed AS (
    SELECT *
    FROM property_explore_columns
    WHERE row_key IN (SELECT row_key FROM exploration_survivors WHERE steps_passed = 6)
), cells AS (
    SELECT row_key, column_name
    FROM (UNPIVOT (SELECT row_key, COLUMNS(* EXCLUDE (row_key))::VARCHAR FROM trimmed)
          ON COLUMNS(* EXCLUDE (row_key)) INTO NAME column_name VALUE cell)
    QUALIFY count(*) OVER (PARTITION BY row_key) >= 26
), kept_columns AS (
    SELECT column_name
    FROM cells
    GROUP BY column_name
    HAVING count(*) >= (SELECT round_even(count(*) / 2, 0) FROM trimmed)
), dense AS (
    SELECT * EXCLUDE (airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid,
                      storytypeid, typeconstructiontypeid, airconditioningdesc,
                      architecturalstyledesc, buildingclassdesc, storydesc, typeconstructiondesc),
           (SELECT list(column_name) FROM kept_columns) AS kept
    FROM trimmed SEMI JOIN cells USING (row_key)
), pruned AS (
    SELECT row_key,
           CASE WHEN list_contains(kept, alias(COLUMNS(* EXCLUDE (row_key, kept))))
                THEN COLUMNS(* EXCLUDE (row_key, kept)) END AS "\0"
    FROM dense
)
SELECT pruned.*,
       CASE WHEN row_number() OVER (ORDER BY draw) <= (count(*) OVER () + 4) // 5 THEN 'test'
            WHEN row_number() OVER (ORDER BY draw DESC) <= count(*) OVER () * 4 // 5 * 7 // 10
                THEN 'train'
            ELSE 'validate' END AS split
FROM pruned JOIN draws ON draws.id = row_key
