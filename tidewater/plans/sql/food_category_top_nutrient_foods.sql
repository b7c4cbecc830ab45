-- with: food_facts
SELECT foodCategory, nutrientName, fdcId, description, nutrientValue, CAST(value_rank AS INTEGER) AS value_rank FROM (
  SELECT *, rank() OVER (PARTITION BY foodCategory, nutrientName ORDER BY nutrientValue DESC) AS value_rank
  FROM food_facts WHERE nutrientValue IS NOT NULL
) WHERE value_rank <= 3
