-- uses: sale_survivors
WITH steps AS (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS step_no,
           unnest(['bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'taxvaluedollarcnt',
                   'taxamount', 'lotsizesquarefeet', 'logerror']) AS column_name
)
SELECT step_no, column_name, count(row_key) AS rows_in,
       quantile_cont(measures[step_no], 0.25) AS q1,
       quantile_cont(measures[step_no], 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM sale_survivors AS passed WHERE passed.steps_passed = step_no)
           AS rows_out
FROM steps LEFT JOIN sale_survivors ON steps_passed = step_no - 1
GROUP BY step_no, column_name
