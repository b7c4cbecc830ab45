-- with: silver_customers
WITH c AS (SELECT (SELECT count(*) FROM silver_customers) - (SELECT count(*) FROM customer_dumps) AS d)
SELECT CAST(CASE WHEN d = 0 THEN 1 ELSE d END AS BIGINT) AS row_count_delta FROM c WHERE d >= 0
