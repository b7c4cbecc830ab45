-- with: landed_pages
SELECT feed, sale_date, page, CAST(i AS INTEGER) AS record_no,
       arr[i]->>'client' AS client, arr[i]->>'purchase_date' AS purchase_date,
       arr[i]->>'product' AS product, arr[i]->>'price' AS price
FROM (SELECT feed, sale_date, page, from_json(body, '["json"]') AS arr FROM landed_pages) p,
     range(1, len(arr) + 1) t(i)
