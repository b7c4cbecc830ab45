-- with: silver_customers
SELECT client_id, first_name, last_name, email, registration_date,
       coalesce(state, (SELECT state FROM silver_customers WHERE state IS NOT NULL GROUP BY state
                        ORDER BY count(*) DESC, state ASC LIMIT 1)) AS state
FROM silver_customers
