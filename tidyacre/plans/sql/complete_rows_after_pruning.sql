-- uses: roll_cells, sparse_pruning
SELECT parcel AS parcelid, count(*)::INT AS n_filled,
       CASE WHEN count(*) < 18 THEN 'sparse'
            WHEN count(*) FILTER (kept) < (SELECT count(*) FROM sparse_pruning WHERE kept)
                THEN 'incomplete'
            ELSE 'complete' END AS outcome
FROM roll_cells JOIN sparse_pruning USING (column_name)
GROUP BY parcel
