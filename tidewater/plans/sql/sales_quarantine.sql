-- Bronze lines silver rejects, each with the first unreadable field.
WITH b AS (
  SELECT CustomerId, PurchaseDate, Product, Price, file_date,
         trim(CustomerId) AS c, trim(PurchaseDate) AS d, trim(Product) AS t,
         regexp_replace(regexp_replace(trim(Price), '^\$', ''), ' *USD$', '') AS p
  FROM bronze_sales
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
  SELECT *,
    CASE WHEN regexp_matches(c, '^[0-9]+$') THEN TRY_CAST(c AS BIGINT) END AS client_id,
    CASE WHEN yy IS NOT NULL AND mm BETWEEN 1 AND 12 THEN
      CASE WHEN dd >= 1 AND dd <= day(last_day(make_date(yy, mm, 1))) THEN make_date(yy, mm, dd) END
    END AS purchase_date,
    CASE WHEN regexp_matches(p, '^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?$')
         THEN TRY_CAST(replace(p, ',', '') AS DECIMAL(18,2)) END AS amount
  FROM ymd
)
SELECT CustomerId, PurchaseDate, Product, Price, file_date,
  CASE WHEN CustomerId IS NULL OR c = '' THEN 'CustomerId missing'
       WHEN client_id IS NULL THEN 'CustomerId unreadable'
       WHEN PurchaseDate IS NULL OR d = '' THEN 'PurchaseDate missing'
       WHEN purchase_date IS NULL THEN 'PurchaseDate unreadable'
       WHEN Product IS NULL OR t = '' THEN 'Product missing'
       WHEN p IS NULL OR p = '' THEN 'Price missing'
       WHEN amount IS NULL THEN 'Price unreadable' END AS reason
FROM typed
WHERE client_id IS NULL OR purchase_date IS NULL OR Product IS NULL OR t = '' OR amount IS NULL
