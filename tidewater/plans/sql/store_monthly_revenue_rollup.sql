-- Revenue by store and month, with store subtotals and a grand total.
WITH p AS (
  SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS pay_month, p.amount
  FROM payment p
  LEFT JOIN rental r ON r.rental_id = p.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
)
SELECT store_id, pay_month,
       CAST(CASE grouping(store_id, pay_month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM p
GROUP BY ROLLUP (store_id, pay_month)
