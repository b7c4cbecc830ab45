-- with: silver_sales, silver_customers, gold_user_profiles_enriched
SELECT client_id, coalesce(age, median(age) OVER ()) AS age, items, spent,
       CASE WHEN spent > 0 THEN log10(CAST(spent AS DOUBLE)) END AS spent_logged,
       (CAST(spent AS DOUBLE) - avg(CAST(spent AS DOUBLE)) OVER ())
         / nullif(stddev_samp(CAST(spent AS DOUBLE)) OVER (), 0) AS spent_standardized,
       favourite_product,
       CAST(coalesce(favourite_product = 'Fridge', false) AS INTEGER) AS is_favourite_product__fridge,
       CAST(coalesce(favourite_product = 'Laptop', false) AS INTEGER) AS is_favourite_product__laptop,
       CAST(coalesce(favourite_product = 'Phone', false) AS INTEGER) AS is_favourite_product__phone,
       CAST(coalesce(favourite_product = 'Tablet', false) AS INTEGER) AS is_favourite_product__tablet,
       CAST(coalesce(favourite_product = 'TV', false) AS INTEGER) AS is_favourite_product__tv,
       CAST(favourite_product IS NULL AS INTEGER) AS is_favourite_product__
FROM (
  SELECT g.client_id,
         CAST(CASE WHEN g.birth_date <= DATE '2022-09-30' THEN date_sub('year', g.birth_date, DATE '2022-09-30') END AS DOUBLE) AS age,
         coalesce(b.items, 0) AS items, CAST(coalesce(b.spent, 0) AS DECIMAL(28,2)) AS spent, b.favourite_product
  FROM gold_user_profiles_enriched g LEFT JOIN (
    SELECT client_id, sum(n) AS items, sum(total) AS spent, first(product_name ORDER BY n DESC, product_name) AS favourite_product
    FROM (SELECT client_id, product_name, count(*) AS n, sum(price) AS total FROM silver_sales GROUP BY ALL) GROUP BY client_id
  ) b ON b.client_id = g.client_id)
