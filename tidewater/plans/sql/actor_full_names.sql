-- Display name of each actor; NULL parts are skipped.
SELECT actor_id, concat_ws(' ', first_name, last_name) AS full_name FROM actor
