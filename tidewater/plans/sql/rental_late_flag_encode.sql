-- Late-return flag (over 7 days) and its 0/1 encoding.
SELECT rental_id, return_date > rental_date + INTERVAL 7 DAY AS returned_late,
       CAST(coalesce(CAST(return_date > rental_date + INTERVAL 7 DAY AS INTEGER), 0) AS INTEGER) AS is_returned_late
FROM rental
