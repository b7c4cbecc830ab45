-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT g.client_id, g.first_name || ' ' || g.last_name AS full_name, g.email, g.phone_number, g.state,
       count(*) AS items, CAST(sum(s.price) AS DECIMAL(28,2)) AS spent, max(s.purchase_date) AS last_purchase,
       (SELECT f.product_name FROM silver_sales f WHERE f.client_id = g.client_id
        GROUP BY f.product_name ORDER BY count(*) DESC, f.product_name LIMIT 1) AS favourite_product
FROM gold_user_profiles_enriched g JOIN silver_sales s ON s.client_id = g.client_id
WHERE g.first_name <> '' AND g.last_name <> '' AND g.email <> ''
GROUP BY ALL
