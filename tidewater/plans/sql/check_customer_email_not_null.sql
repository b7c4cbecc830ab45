-- with: silver_customers
SELECT client_id FROM silver_customers WHERE email IS NULL
