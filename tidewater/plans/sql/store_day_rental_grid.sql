-- Rentals per store and day with zero rows for quiet days.
WITH bounds AS (
  SELECT min(CAST(rental_date AS DATE)) AS lo, max(CAST(rental_date AS DATE)) AS hi FROM rental
), days AS (
  SELECT CAST(d AS DATE) AS day FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), stores AS (
  SELECT DISTINCT store_id FROM inventory
), counts AS (
  SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(*) AS n
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY 1, 2
)
SELECT s.store_id, d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS rentals
FROM stores s CROSS JOIN days d
LEFT JOIN counts c ON c.store_id = s.store_id AND c.day = d.day
