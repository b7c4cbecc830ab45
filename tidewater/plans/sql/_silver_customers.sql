-- Silver customers: the newest dump's cleaned row per numeric client id.
WITH c AS (
  SELECT CASE WHEN regexp_matches(trim(Id), '^[0-9]+$') THEN TRY_CAST(trim(Id) AS BIGINT) END AS client_id,
         dump_date,
         nullif(trim(FirstName), '') AS first_name,
         nullif(trim(LastName), '') AS last_name,
         nullif(lower(trim(Email)), '') AS email,
         trim(RegistrationDate) AS r,
         nullif(trim(State), '') AS state
  FROM customer_dumps
), ymd AS (
  SELECT c.*,
    TRY_CAST(coalesce(nullif(regexp_extract(r, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 1), ''),
                      nullif(regexp_extract(r, '^([0-9]{4})/([0-9]{2})/([0-9]{2})$', 1), '')) AS INTEGER) AS yy,
    TRY_CAST(coalesce(nullif(regexp_extract(r, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 2), ''),
                      nullif(regexp_extract(r, '^([0-9]{4})/([0-9]{2})/([0-9]{2})$', 2), '')) AS INTEGER) AS mm,
    TRY_CAST(coalesce(nullif(regexp_extract(r, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 3), ''),
                      nullif(regexp_extract(r, '^([0-9]{4})/([0-9]{2})/([0-9]{2})$', 3), '')) AS INTEGER) AS dd
  FROM c WHERE client_id IS NOT NULL
), typed AS (
  SELECT client_id, dump_date, first_name, last_name, email,
    CASE WHEN yy IS NOT NULL AND mm BETWEEN 1 AND 12 THEN
      CASE WHEN dd >= 1 AND dd <= day(last_day(make_date(yy, mm, 1))) THEN make_date(yy, mm, dd) END
    END AS registration_date,
    state
  FROM ymd
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY dump_date DESC,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      registration_date DESC NULLS LAST, state DESC NULLS LAST) AS rn
  FROM typed
)
SELECT client_id, first_name, last_name, email, registration_date, state FROM ranked WHERE rn = 1
