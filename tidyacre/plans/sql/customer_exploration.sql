-- uses: customer_acquire, customer_modeling
SELECT *
FROM customer_acquire
WHERE customer_id IN (SELECT customer_id FROM customer_modeling WHERE split = 'train')
