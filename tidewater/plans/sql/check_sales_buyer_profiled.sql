-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT s.client_id, s.purchase_date, s.product_name, s.price
FROM silver_sales s
WHERE s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
  AND NOT EXISTS (SELECT 1 FROM gold_user_profiles_enriched g
                  WHERE g.client_id = s.client_id AND g.state IS NOT NULL AND g.birth_date IS NOT NULL)
