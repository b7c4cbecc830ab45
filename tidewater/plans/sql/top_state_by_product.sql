-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT g.state, CAST(count(*) AS BIGINT) AS tv_count
FROM silver_sales s JOIN gold_user_profiles_enriched g ON g.client_id = s.client_id
WHERE s.product_name = 'TV' AND s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
  AND g.state IS NOT NULL AND g.birth_date IS NOT NULL
  AND year(s.purchase_date) - year(g.birth_date)
      - CASE WHEN month(s.purchase_date) < month(g.birth_date)
               OR (month(s.purchase_date) = month(g.birth_date) AND day(s.purchase_date) < day(g.birth_date))
             THEN 1 ELSE 0 END BETWEEN 20 AND 30
GROUP BY g.state
ORDER BY tv_count DESC, g.state ASC
LIMIT 1
