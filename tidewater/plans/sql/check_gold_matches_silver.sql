-- with: silver_customers, gold_user_profiles_enriched
(SELECT 'a_minus_b' AS which_diff, * FROM (
   SELECT client_id, email, registration_date FROM gold_user_profiles_enriched
   EXCEPT SELECT client_id, email, registration_date FROM silver_customers))
UNION ALL
(SELECT 'b_minus_a' AS which_diff, * FROM (
   SELECT client_id, email, registration_date FROM silver_customers
   EXCEPT SELECT client_id, email, registration_date FROM gold_user_profiles_enriched))
