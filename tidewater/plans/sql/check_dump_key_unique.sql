-- Customer ids held more than once within one dump.
SELECT Id, dump_date, CAST(count(*) AS BIGINT) AS n FROM customer_dumps GROUP BY Id, dump_date HAVING count(*) > 1
