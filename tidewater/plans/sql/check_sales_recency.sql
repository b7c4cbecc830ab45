-- with: silver_sales
SELECT product_name, max(purchase_date) AS latest_date FROM silver_sales GROUP BY product_name
HAVING max(purchase_date) < DATE '2022-09-28'
