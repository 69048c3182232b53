SELECT * REPLACE (if(isnan(annual_income), NULL, annual_income) AS annual_income)
FROM mall_customers
