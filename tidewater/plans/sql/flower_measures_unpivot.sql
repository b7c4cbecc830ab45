-- One row per sample and measure, NULL values kept.
SELECT sample_id, species, 'sepal_length' AS field_name, CAST(sepal_length AS DOUBLE) AS value FROM flower_samples
UNION ALL SELECT sample_id, species, 'sepal_width', CAST(sepal_width AS DOUBLE) FROM flower_samples
UNION ALL SELECT sample_id, species, 'petal_length', CAST(petal_length AS DOUBLE) FROM flower_samples
UNION ALL SELECT sample_id, species, 'petal_width', CAST(petal_width AS DOUBLE) FROM flower_samples
