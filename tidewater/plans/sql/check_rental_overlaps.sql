-- Rentals of one copy that are inverted or overlap the next rental.
WITH r AS (
  SELECT inventory_id, rental_id, rental_date AS lower_bound,
         coalesce(return_date, TIMESTAMP '2100-01-01 00:00:00') AS upper_bound
  FROM rental
), n AS (
  SELECT *, lead(lower_bound) OVER (PARTITION BY inventory_id ORDER BY lower_bound, upper_bound, rental_id) AS next_lower_bound
  FROM r
)
SELECT inventory_id, rental_id, lower_bound, upper_bound, next_lower_bound,
       CASE WHEN lower_bound > upper_bound THEN 'inverted' ELSE 'overlap' END AS violation
FROM n
WHERE lower_bound > upper_bound OR (next_lower_bound IS NOT NULL AND upper_bound > next_lower_bound)
