-- with: silver_sales
SELECT purchase_date,
  CAST(count(*) FILTER (WHERE product_name = 'TV') AS BIGINT) AS "TV",
  CAST(count(*) FILTER (WHERE product_name = 'Phone') AS BIGINT) AS "Phone",
  CAST(count(*) FILTER (WHERE product_name = 'Laptop') AS BIGINT) AS "Laptop",
  CAST(count(*) FILTER (WHERE product_name = 'Tablet') AS BIGINT) AS "Tablet",
  CAST(count(*) FILTER (WHERE product_name = 'Headphones') AS BIGINT) AS "Headphones",
  CAST(count(*) FILTER (WHERE product_name = 'Blender') AS BIGINT) AS "Blender",
  CAST(count(*) FILTER (WHERE product_name = 'Kettle') AS BIGINT) AS "Kettle",
  CAST(count(*) FILTER (WHERE product_name = 'Fridge') AS BIGINT) AS "Fridge"
FROM silver_sales GROUP BY purchase_date
