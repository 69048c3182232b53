-- The parcels still present after each outlier step.
-- uses: roll
WITH RECURSIVE survivors(parcelid, measures, steps_passed) AS (
    SELECT parcelid,
           [bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, structuretaxvaluedollarcnt,
            taxamount, lotsizesquarefeet],
           0
    FROM roll
    UNION ALL
    SELECT parcelid, measures, steps_passed + 1
    FROM (SELECT *,
                 measures[steps_passed + 1] AS measure,
                 quantile_cont(measure, 0.25::DOUBLE) OVER () AS q1,
                 quantile_cont(measure, 0.75::DOUBLE) OVER () AS q3
          FROM survivors)
    WHERE measure > q1 - 1.5 * (q3 - q1) AND measure < q3 + 1.5 * (q3 - q1)
)
SELECT * FROM survivors
