-- Distinct rows present in both the first and the last dump.
SELECT Id, FirstName, LastName, Email, RegistrationDate, State FROM customer_dumps
WHERE dump_date = (SELECT min(dump_date) FROM customer_dumps)
INTERSECT
SELECT Id, FirstName, LastName, Email, RegistrationDate, State FROM customer_dumps
WHERE dump_date = (SELECT max(dump_date) FROM customer_dumps)
