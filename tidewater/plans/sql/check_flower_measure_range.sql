-- Samples whose petal length lies outside [0.1, 10].
SELECT sample_id, petal_length FROM flower_samples WHERE petal_length < 0.1 OR petal_length > 10
