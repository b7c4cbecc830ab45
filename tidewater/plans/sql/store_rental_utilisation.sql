-- Hours each store's copies were out per day, and that over copies times 24.
WITH bounds AS (
  SELECT min(CAST(rental_date AS DATE)) AS lo, max(CAST(rental_date AS DATE)) AS hi FROM rental
), spans AS (
  SELECT r.inventory_id, r.rental_date AS s,
         least(coalesce(r.return_date, CAST(b.hi + INTERVAL 1 DAY AS TIMESTAMP)),
               CAST(b.hi + INTERVAL 1 DAY AS TIMESTAMP)) AS e
  FROM rental r, bounds b
), days AS (
  SELECT inventory_id, s, e, CAST(d AS DATE) AS day
  FROM spans, range(CAST(CAST(s AS DATE) AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE e > s
), per_store AS (
  SELECT i.store_id, day,
         sum(epoch_us(least(e, CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) - greatest(s, CAST(day AS TIMESTAMP)))) AS micros
  FROM days JOIN inventory i ON i.inventory_id = days.inventory_id
  GROUP BY 1, 2
), stores AS (
  SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id
), grid AS (
  SELECT st.store_id, st.copies, CAST(d AS DATE) AS day
  FROM stores st, bounds b, range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT g.store_id, g.day, CAST(coalesce(p.micros, 0) AS DOUBLE) / 3600000000.0 AS out_hours,
       CAST(coalesce(p.micros, 0) AS DOUBLE) / 3600000000.0 / (g.copies * 24.0) AS utilisation
FROM grid g LEFT JOIN per_store p ON p.store_id = g.store_id AND p.day = g.day
