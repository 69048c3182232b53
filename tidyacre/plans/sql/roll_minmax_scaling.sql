-- uses: roll, sales
WITH measures AS (
    SELECT parcelid,
           EXISTS (SELECT 1 FROM sales
                   WHERE sales.parcelid = roll.parcelid AND transactiondate <= DATE '2017-12-31')
               AS in_fit,
           bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, yearbuilt, lotsizesquarefeet,
           latitude, longitude
    FROM roll
)
SELECT parcelid, in_fit,
       (COLUMNS(* EXCLUDE (parcelid, in_fit))
            - min(COLUMNS(* EXCLUDE (parcelid, in_fit))) FILTER (in_fit) OVER ())
       / coalesce(nullif(
             max(COLUMNS(* EXCLUDE (parcelid, in_fit))) FILTER (in_fit) OVER ()
             - min(COLUMNS(* EXCLUDE (parcelid, in_fit))) FILTER (in_fit) OVER (), 0), 1)
       AS "\0_scaled"
FROM measures
