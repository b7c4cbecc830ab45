-- Rentals, returns and late returns (over 7 days) per store and month.
SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS rental_month,
       CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(r.return_date) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE r.return_date > r.rental_date + INTERVAL 7 DAY) AS BIGINT) AS late_returns,
       CASE WHEN count(r.return_date) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE r.return_date > r.rental_date + INTERVAL 7 DAY) AS DOUBLE)
                 / CAST(count(r.return_date) AS DOUBLE) END AS late_share
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
