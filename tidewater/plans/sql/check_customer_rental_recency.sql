SELECT customer_id, max(rental_date) AS latest_rental
FROM rental
GROUP BY customer_id
HAVING max(rental_date) < TIMESTAMP '2022-08-30 12:00:00'
