-- uses: sales
SELECT (row_number() OVER (ORDER BY row_key))::INT AS row_no, * FROM sales QUALIFY row_no <= 5
