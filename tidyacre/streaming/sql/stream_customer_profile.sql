-- uses: customer_acquire
WITH measures AS (
    SELECT customer_id, column_name, number
    FROM (SELECT customer_id, COLUMNS(['age', 'annual_income', 'spending_score'])::DOUBLE
          FROM customer_acquire)
         UNPIVOT INCLUDE NULLS (number FOR column_name IN (age, annual_income, spending_score))
)
SELECT column_name, count(number) AS n_filled, count(customer_id) - count(number) AS n_missing,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       stddev_samp(number) AS std_value
FROM (VALUES ('age'), ('annual_income'), ('spending_score')) AS profiled(column_name)
LEFT JOIN measures USING (column_name)
GROUP BY column_name
