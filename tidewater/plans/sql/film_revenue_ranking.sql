-- Rentals and revenue per film, ranked by revenue inside its category.
WITH paid AS (
  SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY rental_id
), per_film AS (
  SELECT i.film_id, count(*) AS rentals, sum(p.paid) AS revenue
  FROM rental r
  JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN paid p ON p.rental_id = r.rental_id
  GROUP BY i.film_id
), films AS (
  SELECT f.film_id, f.title, f.category,
         CAST(coalesce(pf.rentals, 0) AS BIGINT) AS rentals,
         CAST(coalesce(pf.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM film f LEFT JOIN per_film pf ON pf.film_id = f.film_id
)
SELECT film_id, title, category, rentals, revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank
FROM films
