-- uses: customer_acquire, draws
SELECT customer_id, age, annual_income, spending_score,
       coalesce(gender = 'Female', false) AS is_female,
       CASE WHEN row_number() OVER (ORDER BY draw) <= (count(*) OVER () + 4) // 5 THEN 'test'
            WHEN row_number() OVER (ORDER BY draw DESC) <= count(*) OVER () * 4 // 5 * 7 // 10
                THEN 'train'
            ELSE 'validate' END AS split
FROM customer_acquire JOIN draws ON draws.id = customer_id
