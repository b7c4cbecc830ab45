-- Raw product values by row count.
SELECT Product AS value, CAST(count(*) AS BIGINT) AS n FROM bronze_sales GROUP BY Product
ORDER BY n DESC, value ASC NULLS LAST
