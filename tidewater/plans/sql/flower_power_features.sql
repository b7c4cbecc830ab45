-- Exponential, polynomial and power features.
SELECT sample_id,
  exp(petal_width) AS petal_width_exp,
  pow(sepal_length, 2) AS sepal_length_squared,
  CASE WHEN petal_length >= 0 THEN pow(petal_length, 0.5) END AS petal_length_sqrt,
  CASE WHEN sepal_length < 0 AND sepal_width <> floor(sepal_width) THEN NULL
       ELSE pow(sepal_length, sepal_width) END AS sepal_length_pow_sepal_width
FROM flower_samples
