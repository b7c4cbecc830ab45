-- with: food_facts
SELECT * FROM food_facts
