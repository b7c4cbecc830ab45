-- with: silver_sales
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
       avg(CAST(price AS DOUBLE)) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM silver_sales
