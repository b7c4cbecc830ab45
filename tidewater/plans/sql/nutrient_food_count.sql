-- with: food_facts
SELECT nutrientName, CAST(count(DISTINCT fdcId) AS BIGINT) AS uniqueFoodItemCount FROM food_facts GROUP BY 1
