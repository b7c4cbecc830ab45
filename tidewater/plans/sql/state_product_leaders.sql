-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT state, product_name, items FROM (
  SELECT g.state, s.product_name, CAST(count(*) AS BIGINT) AS items,
         max(count(*)) OVER (PARTITION BY g.state) AS top
  FROM silver_sales s JOIN gold_user_profiles_enriched g ON g.client_id = s.client_id
  WHERE g.state IS NOT NULL
  GROUP BY g.state, s.product_name
) WHERE items = top
