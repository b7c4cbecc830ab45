-- with: silver_sales, silver_customers
-- The retail checks with their failure counts.
WITH counts AS (
  SELECT 'check_product_accepted_values' AS check_name, (SELECT count(*) FROM (
    SELECT product_name FROM silver_sales WHERE product_name IS NOT NULL
      AND product_name NOT IN ('TV', 'Phone', 'Laptop', 'Tablet', 'Headphones', 'Blender', 'Kettle', 'Fridge')
    GROUP BY product_name)) AS failures
  UNION ALL SELECT 'check_sales_recency', (SELECT count(*) FROM (
    SELECT product_name FROM silver_sales GROUP BY product_name HAVING max(purchase_date) < DATE '2022-09-28'))
  UNION ALL SELECT 'check_customers_fewer_rows', (SELECT count(*) FROM (
    SELECT 1 WHERE (SELECT count(*) FROM silver_customers) >= (SELECT count(*) FROM customer_dumps)))
  UNION ALL SELECT 'check_customer_email_not_null', (SELECT count(*) FROM silver_customers WHERE email IS NULL)
  UNION ALL SELECT 'check_dump_key_unique', (SELECT count(*) FROM (
    SELECT Id, dump_date FROM customer_dumps GROUP BY Id, dump_date HAVING count(*) > 1))
  UNION ALL SELECT 'check_state_not_null_proportion', (SELECT count(*) FROM (
    SELECT dump_date FROM customer_dumps GROUP BY dump_date
    HAVING CAST(count(State) AS DOUBLE) / count(*) < 0.9 OR CAST(count(State) AS DOUBLE) / count(*) > 1))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
