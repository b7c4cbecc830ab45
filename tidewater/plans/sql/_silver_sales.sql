-- Silver sales: bronze rows whose four fields all read cleanly.
WITH b AS (
  SELECT trim(CustomerId) AS c, trim(PurchaseDate) AS d, trim(Product) AS t,
         regexp_replace(regexp_replace(trim(Price), '^\$', ''), ' *USD$', '') AS p
  FROM bronze_sales
), spell AS (
  SELECT k, t AS product_name FROM (
    SELECT lower(t) AS k, t,
           row_number() OVER (PARTITION BY lower(t) ORDER BY count(*) DESC, t ASC) AS rn
    FROM b WHERE t <> '' GROUP BY lower(t), t
  ) WHERE rn = 1
), ymd AS (
  SELECT b.*,
    TRY_CAST(coalesce(
      nullif(regexp_extract(d, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 1), ''),
      nullif(regexp_extract(d, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1), ''),
      nullif(regexp_extract(d, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', 3), ''),
      nullif(regexp_extract(d, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$', 1), '')
    ) AS INTEGER) AS yy,
    TRY_CAST(coalesce(
      nullif(regexp_extract(d, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 2), ''),
      nullif(regexp_extract(d, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), ''),
      nullif(regexp_extract(d, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', 1), ''),
      nullif(regexp_extract(d, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$', 2), '')
    ) AS INTEGER) AS mm,
    TRY_CAST(coalesce(
      nullif(regexp_extract(d, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 3), ''),
      nullif(regexp_extract(d, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), ''),
      nullif(regexp_extract(d, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', 2), ''),
      nullif(regexp_extract(d, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$', 3), '')
    ) AS INTEGER) AS dd
  FROM b
), typed AS (
  SELECT
    CASE WHEN regexp_matches(c, '^[0-9]+$') THEN TRY_CAST(c AS BIGINT) END AS client_id,
    CASE WHEN yy IS NOT NULL AND mm BETWEEN 1 AND 12 THEN
      CASE WHEN dd >= 1 AND dd <= day(last_day(make_date(yy, mm, 1))) THEN make_date(yy, mm, dd) END
    END AS purchase_date,
    CASE WHEN t <> '' THEN s.product_name END AS product_name,
    CASE WHEN regexp_matches(p, '^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?$')
         THEN TRY_CAST(replace(p, ',', '') AS DECIMAL(18,2)) END AS price
  FROM ymd LEFT JOIN spell s ON s.k = lower(ymd.t)
)
SELECT client_id, purchase_date, product_name, price
FROM typed
WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
