SELECT staff_id, rental_hour, previous_hour FROM (
  SELECT staff_id, h AS rental_hour, lag(h) OVER (PARTITION BY staff_id ORDER BY h) AS previous_hour
  FROM (SELECT DISTINCT staff_id, date_trunc('hour', rental_date) AS h FROM rental)
) WHERE rental_hour <> previous_hour + INTERVAL 1 HOUR
