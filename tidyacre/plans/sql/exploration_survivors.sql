-- The homes still present after each outlier step of the exploration.
-- uses: property_explore_columns
WITH RECURSIVE survivors(row_key, measures, steps_passed) AS (
    SELECT row_key,
           [bedrooms, bathrooms, area, tax_value, tax_amount, lot_size],
           0
    FROM property_explore_columns
    WHERE lot_size < 200000
    UNION ALL
    SELECT row_key, measures, steps_passed + 1
    FROM (SELECT *,
                 measures[steps_passed + 1] AS measure,
                 quantile_cont(measure, 0.25::DOUBLE) OVER () AS q1,
                 quantile_cont(measure, 0.75::DOUBLE) OVER () AS q3
          FROM survivors)
    WHERE measure > q1 - 1.5 * (q3 - q1) AND measure < q3 + 1.5 * (q3 - q1)
)
SELECT * FROM survivors
