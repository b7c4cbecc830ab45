-- with: silver_sales
SELECT md5(concat_ws('-', coalesce(CAST(client_id AS VARCHAR), ''), coalesce(strftime(purchase_date, '%Y-%m-%d'), ''),
                          coalesce(product_name, ''), coalesce(CAST(price AS VARCHAR), ''))) AS sale_key,
       client_id, purchase_date, product_name, price
FROM silver_sales
