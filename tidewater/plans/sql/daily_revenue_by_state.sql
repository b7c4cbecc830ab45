-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT s.purchase_date, g.state, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(s.price) AS DECIMAL(28,2)) AS revenue, CAST(count(DISTINCT s.client_id) AS BIGINT) AS buyers
FROM silver_sales s LEFT JOIN gold_user_profiles_enriched g ON g.client_id = s.client_id
GROUP BY s.purchase_date, g.state
