-- Pages a reader lands: latest fetch per page, read from 1 until the first empty
-- page or a gap; units holding a malformed page land nothing.
WITH latest AS (
  SELECT feed, sale_date, page, page_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, sale_date, page ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM sales_pages
  ) WHERE rn = 1
), parsed AS (
  SELECT *,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(from_json(body, '["json"]'), lambda x: json_type(x) = 'OBJECT')), true)
         ELSE false END AS valid,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) = 0 ELSE false END AS empty
  FROM latest
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, sale_date ORDER BY page) AS seq,
         min(CASE WHEN valid AND empty THEN page END) OVER (PARTITION BY feed, sale_date) AS stop
  FROM parsed
), pages_read AS (
  SELECT * FROM marked WHERE page = seq AND page < coalesce(stop, 1073741824)
)
SELECT feed, sale_date, page, body FROM pages_read r
WHERE NOT EXISTS (SELECT 1 FROM pages_read b WHERE b.feed = r.feed AND b.sale_date = r.sale_date AND NOT b.valid)
