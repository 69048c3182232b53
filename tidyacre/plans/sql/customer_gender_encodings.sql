SELECT customer_id, gender, coalesce(gender = 'Female', false) AS is_female,
       CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS is_female_code
FROM mall_customers
