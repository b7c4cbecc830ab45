-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT g.state,
  CAST(CASE WHEN g.birth_date <= s.purchase_date THEN year(s.purchase_date) - year(g.birth_date)
      - CASE WHEN month(s.purchase_date) < month(g.birth_date)
               OR (month(s.purchase_date) = month(g.birth_date) AND day(s.purchase_date) < day(g.birth_date))
             THEN 1 ELSE 0 END END AS INTEGER) AS age,
  count(*) AS items, CAST(sum(s.price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT s.client_id) AS buyers
FROM silver_sales s LEFT JOIN gold_user_profiles_enriched g ON g.client_id = s.client_id
GROUP BY 1, 2
