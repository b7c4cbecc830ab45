-- with: food_facts
SELECT foodCategory, nutrientName, sum(nutrientValue) AS totalNutrientValue FROM food_facts GROUP BY 1, 2
