-- with: silver_sales
SELECT CAST(CASE WHEN price < 0 THEN 0 WHEN price >= 3000 THEN 11 ELSE floor(price / 300) + 1 END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS items, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM silver_sales GROUP BY 1
