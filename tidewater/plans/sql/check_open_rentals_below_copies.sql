SELECT film_id, open_rentals, copies,
       CASE WHEN open_rentals = copies THEN 1 ELSE open_rentals - copies END AS row_count_delta
FROM (SELECT i.film_id, count(*) AS open_rentals FROM rental r JOIN inventory i USING (inventory_id)
      WHERE r.return_date IS NULL GROUP BY i.film_id)
JOIN (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) USING (film_id)
WHERE open_rentals >= copies
