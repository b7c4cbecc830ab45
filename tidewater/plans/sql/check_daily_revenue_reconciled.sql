WITH a AS (
  SELECT CAST(payment_date AS DATE) AS pay_day, CAST(round(sum(amount), 0) AS DECIMAL(28,0)) AS revenue
  FROM payment GROUP BY 1
), b AS (
  SELECT CAST(payment_date AS DATE) AS pay_day, CAST(round(sum(amount), 0) AS DECIMAL(28,0)) AS revenue
  FROM payment WHERE rental_id IN (SELECT rental_id FROM rental) GROUP BY 1
)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
