-- with: food_facts
SELECT nutrientName, nutrientUnit, avg(nutrientValue) AS avgNutrientValue FROM food_facts GROUP BY 1, 2
