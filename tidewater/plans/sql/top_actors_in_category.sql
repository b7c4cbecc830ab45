-- Three actors in the most Children films.
WITH counted AS (
  SELECT fa.actor_id, CAST(count(*) AS BIGINT) AS films_count
  FROM film_actor fa
  JOIN actor a ON a.actor_id = fa.actor_id
  JOIN film f ON f.film_id = fa.film_id
  WHERE f.category = 'Children'
  GROUP BY fa.actor_id
  ORDER BY films_count DESC, fa.actor_id ASC
  LIMIT 3
)
SELECT c.actor_id, a.first_name || ' ' || a.last_name AS actor, c.films_count
FROM counted c JOIN actor a ON a.actor_id = c.actor_id
ORDER BY c.films_count DESC, c.actor_id
