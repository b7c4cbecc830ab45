-- Records of landed pages whose every record is well typed.
WITH r AS (
  SELECT feed, sale_date, page, CAST(i AS INTEGER) AS record_no, arr[i] AS e
  FROM (SELECT feed, sale_date, page, from_json(body, '["json"]') AS arr FROM landed_pages) p,
       range(1, len(arr) + 1) t(i)
), checked AS (
  SELECT *,
    coalesce(json_type(e->'client'), '') = 'VARCHAR' AND coalesce(json_type(e->'purchase_date'), '') = 'VARCHAR'
    AND coalesce(json_type(e->'product'), '') = 'VARCHAR'
    AND coalesce(json_type(e->'price'), '') IN ('BIGINT', 'UBIGINT')
    AND coalesce(TRY_CAST(e->>'price' AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AS good
  FROM r
)
SELECT feed, sale_date, page, record_no, e->>'client' AS client, e->>'purchase_date' AS purchase_date,
       e->>'product' AS product, TRY_CAST(e->>'price' AS INTEGER) AS price
FROM checked c
WHERE NOT EXISTS (SELECT 1 FROM checked b WHERE b.feed = c.feed AND b.sale_date = c.sale_date AND b.page = c.page AND NOT b.good)
