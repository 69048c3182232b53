-- uses: sales, residential_roll, property_acquire
WITH earlier AS (
    SELECT row_key
    FROM sales SEMI JOIN residential_roll USING (parcelid)
    WHERE transactiondate < DATE '2017-10-01'
    QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
), changes AS (
    SELECT row_key,
           CASE WHEN later.row_key IS NULL THEN 'deleted'
                WHEN earlier.row_key IS NULL THEN 'inserted'
                ELSE 'kept' END AS change_kind
    FROM earlier FULL JOIN property_acquire AS later USING (row_key)
)
SELECT row_key, change_kind, parcelid, transactiondate, logerror
FROM changes JOIN sales USING (row_key)
