-- Profiles copied unchanged.
SELECT email, full_name, state, birth_date, phone_number FROM user_profiles
