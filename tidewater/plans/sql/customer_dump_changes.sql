-- Rows each dump adds or changes against the previous dump, as a multiset difference.
WITH days AS (SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS prev FROM (SELECT DISTINCT dump_date FROM customer_dumps)),
counts AS (SELECT dump_date, Id, FirstName, LastName, Email, RegistrationDate, State, count(*) AS n
           FROM customer_dumps GROUP BY ALL),
diff AS (
  SELECT c.dump_date, c.Id, c.FirstName, c.LastName, c.Email, c.RegistrationDate, c.State,
         c.n - coalesce(p.n, 0) AS k
  FROM counts c JOIN days d ON d.dump_date = c.dump_date AND d.prev IS NOT NULL
  LEFT JOIN counts p ON p.dump_date = d.prev AND p.Id IS NOT DISTINCT FROM c.Id
    AND p.FirstName IS NOT DISTINCT FROM c.FirstName AND p.LastName IS NOT DISTINCT FROM c.LastName
    AND p.Email IS NOT DISTINCT FROM c.Email AND p.RegistrationDate IS NOT DISTINCT FROM c.RegistrationDate
    AND p.State IS NOT DISTINCT FROM c.State
)
SELECT dump_date, Id, FirstName, LastName, Email, RegistrationDate, State
FROM diff, range(k) t(i) WHERE k > 0
