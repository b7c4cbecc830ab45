-- Bronze sales as delivered.
SELECT CustomerId, PurchaseDate, Product, Price, file_date FROM bronze_sales
