-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT g.state,
  count(DISTINCT CASE WHEN s.product_name = 'TV' THEN s.client_id END) AS TV,
  count(DISTINCT CASE WHEN s.product_name = 'Phone' THEN s.client_id END) AS Phone,
  count(DISTINCT CASE WHEN s.product_name = 'Laptop' THEN s.client_id END) AS Laptop,
  count(DISTINCT CASE WHEN s.product_name = 'Tablet' THEN s.client_id END) AS Tablet,
  count(DISTINCT CASE WHEN s.product_name = 'Headphones' THEN s.client_id END) AS Headphones,
  count(DISTINCT CASE WHEN s.product_name = 'Blender' THEN s.client_id END) AS Blender,
  count(DISTINCT CASE WHEN s.product_name = 'Kettle' THEN s.client_id END) AS Kettle,
  count(DISTINCT CASE WHEN s.product_name = 'Fridge' THEN s.client_id END) AS Fridge
FROM silver_sales s LEFT JOIN gold_user_profiles_enriched g ON g.client_id = s.client_id
GROUP BY g.state
