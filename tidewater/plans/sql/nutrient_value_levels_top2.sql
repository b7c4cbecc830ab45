-- with: food_facts
SELECT dataType, fdcId, nutrientValue, CAST(value_level AS INTEGER) AS value_level FROM (
  SELECT *, dense_rank() OVER (PARTITION BY dataType ORDER BY nutrientValue DESC) AS value_level
  FROM food_facts WHERE nutrientName = 'Energy' AND nutrientValue IS NOT NULL
) WHERE value_level <= 2
