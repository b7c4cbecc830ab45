-- with: silver_customers, gold_user_profiles_enriched
SELECT * FROM gold_user_profiles_enriched
