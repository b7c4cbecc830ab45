-- Each customer's earliest rental, ties by the smallest rental id.
SELECT customer_id, rental_id, rental_date, inventory_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS rn
  FROM rental
) WHERE rn = 1
