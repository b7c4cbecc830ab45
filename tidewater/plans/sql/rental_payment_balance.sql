-- Paid against the film's rate per rental, NULL-safe.
WITH paid AS (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY rental_id)
SELECT r.rental_id, f.rental_rate AS rate, CAST(p.paid AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(p.paid, 0) - coalesce(f.rental_rate, 0) AS DECIMAL(28,2)) AS balance,
       CASE WHEN f.rental_rate IS NULL OR f.rental_rate = 0 OR p.paid IS NULL THEN NULL
            ELSE CAST(p.paid AS DOUBLE) / CAST(f.rental_rate AS DOUBLE) END AS paid_ratio
FROM rental r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN paid p ON p.rental_id = r.rental_id
