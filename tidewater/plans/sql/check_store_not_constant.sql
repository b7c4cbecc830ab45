-- Films whose copies all sit in one store.
SELECT film_id, max(store_id) AS store_id FROM inventory GROUP BY film_id HAVING count(DISTINCT store_id) = 1
