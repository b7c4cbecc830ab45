-- Gold customers: silver customers with gaps filled from the profile of the same email.
SELECT c.client_id,
  coalesce(c.first_name, CASE WHEN strpos(p.full_name, ' ') > 0
                              THEN substr(p.full_name, 1, strpos(p.full_name, ' ') - 1)
                              ELSE p.full_name END) AS first_name,
  coalesce(c.last_name, CASE WHEN strpos(p.full_name, ' ') > 0
                             THEN substr(p.full_name, strpos(p.full_name, ' ') + 1) END) AS last_name,
  c.email, c.registration_date, coalesce(c.state, p.state) AS state, p.birth_date, p.phone_number
FROM silver_customers c LEFT JOIN user_profiles p ON p.email = c.email
