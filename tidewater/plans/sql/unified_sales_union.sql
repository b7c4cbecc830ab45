-- with: silver_sales, landed_pages, feed_records
SELECT 'silver_sales' AS source_relation, client_id, purchase_date, product_name, price,
       CAST(NULL AS VARCHAR) AS feed, CAST(NULL AS DATE) AS sale_date, CAST(NULL AS INTEGER) AS page,
       CAST(NULL AS INTEGER) AS record_no, CAST(NULL AS VARCHAR) AS client, CAST(NULL AS VARCHAR) AS product
FROM silver_sales
UNION ALL
SELECT 'feed_sales', CAST(NULL AS BIGINT), TRY_CAST(purchase_date AS DATE), CAST(NULL AS VARCHAR),
       CAST(price AS DECIMAL(18,2)), feed, sale_date, page, record_no, client, product
FROM feed_records
