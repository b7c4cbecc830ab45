-- Dumps where under 90% of rows carry a state.
SELECT dump_date, share FROM (
  SELECT dump_date, CAST(count(State) AS DOUBLE) / count(*) AS share FROM customer_dumps GROUP BY dump_date
) WHERE share < 0.9 OR share > 1
