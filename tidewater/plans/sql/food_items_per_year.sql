-- with: food_facts
SELECT publicationYear, CAST(count(*) AS BIGINT) AS foodItemCount FROM food_facts GROUP BY 1
