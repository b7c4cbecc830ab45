-- Category with the highest payment revenue; untraceable payments fall in NULL.
SELECT f.category AS name, CAST(sum(p.amount) AS DECIMAL(28,2)) AS rental_revenue
FROM payment p
LEFT JOIN rental r ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
GROUP BY f.category
ORDER BY rental_revenue DESC, name ASC NULLS LAST
LIMIT 1
