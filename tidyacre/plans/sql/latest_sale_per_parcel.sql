-- uses: sales
SELECT *, count(*) OVER (PARTITION BY parcelid, transactiondate) AS n_tied
FROM sales
WHERE parcelid IS NOT NULL
QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
