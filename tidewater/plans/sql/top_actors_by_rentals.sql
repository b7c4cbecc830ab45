-- Ten actors with the most distinct rentals of their films; unlinked rentals go to the NULL actor.
WITH linked AS (
  SELECT r.rental_id, fa.actor_id
  FROM rental r
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN (SELECT DISTINCT film_id, actor_id FROM film_actor) fa ON fa.film_id = i.film_id
), counted AS (
  SELECT actor_id, CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals_count
  FROM linked GROUP BY actor_id
  ORDER BY rentals_count DESC, actor_id ASC NULLS LAST
  LIMIT 10
)
SELECT c.actor_id, concat_ws(' ', a.first_name, a.last_name) AS actor, c.rentals_count
FROM counted c LEFT JOIN actor a ON a.actor_id = c.actor_id
ORDER BY c.rentals_count DESC, c.actor_id ASC NULLS LAST
