-- with: silver_sales
WITH a AS (SELECT file_date AS day, count(*) AS n FROM bronze_sales GROUP BY 1),
b AS (SELECT purchase_date AS day, count(*) AS n FROM silver_sales GROUP BY 1)
SELECT coalesce(a.day, b.day) AS day, CAST(coalesce(a.n, 0) AS BIGINT) AS bronze_count,
       CAST(coalesce(b.n, 0) AS BIGINT) AS silver_count,
       CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS diff_count
FROM a FULL JOIN b ON a.day = b.day
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
