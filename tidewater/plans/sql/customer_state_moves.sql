-- with: silver_customers
SELECT c.client_id, c.email, c.state, p.state AS profile_state
FROM silver_customers c JOIN user_profiles p ON p.email = c.email
WHERE c.state IS NOT NULL AND c.state <> p.state
