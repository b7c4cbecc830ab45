-- Versions of each customer's record: runs of successive dumps that hold the same one.
WITH day AS (
  SELECT dump_date, row_number() OVER (ORDER BY dump_date) AS day_no,
         lead(dump_date) OVER (ORDER BY dump_date) AS next_dump
  FROM (SELECT DISTINCT dump_date FROM customer_dumps)
), cleaned AS (
  SELECT TRY_CAST(trim(Id) AS BIGINT) AS client_id, dump_date, nullif(trim(FirstName), '') AS first_name,
         nullif(trim(LastName), '') AS last_name, nullif(lower(trim(Email)), '') AS email,
         CASE WHEN regexp_full_match(trim(RegistrationDate), '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}')
              THEN CAST(try_strptime(replace(trim(RegistrationDate), '/', '-'), '%Y-%m-%d') AS DATE) END AS registration_date,
         nullif(trim(State), '') AS state
  FROM customer_dumps WHERE regexp_full_match(trim(Id), '[0-9]+')
), record AS (
  SELECT * FROM cleaned WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id, dump_date ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
                             email NULLS FIRST, registration_date NULLS FIRST, state NULLS FIRST) = 1
), run AS (
  SELECT record.*, day_no, next_dump, day_no - row_number() OVER (
           PARTITION BY client_id, first_name, last_name, email, registration_date, state ORDER BY day_no) AS run_no
  FROM record JOIN day USING (dump_date)
)
SELECT client_id, first_name, last_name, email, registration_date, state,
       min(dump_date) AS valid_from, arg_max_null(next_dump, day_no) AS valid_to
FROM run GROUP BY client_id, first_name, last_name, email, registration_date, state, run_no
