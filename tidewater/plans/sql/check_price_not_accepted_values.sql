-- Forbidden placeholder prices present.
SELECT DISTINCT Price AS value FROM bronze_sales WHERE Price IN ('n/a', 'free', '')
