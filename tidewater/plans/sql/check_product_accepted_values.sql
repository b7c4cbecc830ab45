-- with: silver_sales
SELECT product_name AS value, CAST(count(*) AS BIGINT) AS n FROM silver_sales
WHERE product_name IS NOT NULL
  AND product_name NOT IN ('TV', 'Phone', 'Laptop', 'Tablet', 'Headphones', 'Blender', 'Kettle', 'Fridge')
GROUP BY product_name
