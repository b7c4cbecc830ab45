-- (value, count) pairs of rental ids found on one side only.
WITH a AS (SELECT rental_id, CAST(count(*) AS BIGINT) AS n FROM rental WHERE rental_id IS NOT NULL GROUP BY 1),
b AS (SELECT rental_id, CAST(count(*) AS BIGINT) AS n FROM payment WHERE rental_id IS NOT NULL GROUP BY 1)
(SELECT 'rental' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT 'payment' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
