-- Raw products rarer than 5% of all rows become Other.
WITH counts AS (SELECT Product, count(*) AS n FROM bronze_sales WHERE Product IS NOT NULL GROUP BY Product),
total AS (SELECT count(*) AS total FROM bronze_sales)
SELECT b.CustomerId, b.PurchaseDate, b.Product, b.Price, b.file_date,
       CASE WHEN b.Product IS NULL THEN NULL WHEN c.n >= 0.05 * t.total THEN b.Product ELSE 'Other' END AS product_encoded
FROM bronze_sales b LEFT JOIN counts c ON c.Product = b.Product CROSS JOIN total t
