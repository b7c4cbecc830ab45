-- Distinct films per category; a NULL category is one group.
SELECT category AS film_category, CAST(count(DISTINCT film_id) AS BIGINT) AS films_count
FROM film
GROUP BY category
ORDER BY films_count DESC, film_category ASC NULLS LAST
