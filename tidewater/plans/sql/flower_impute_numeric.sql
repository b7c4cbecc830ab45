-- Mean fill for three measures, interpolated median fill for petal width.
SELECT sample_id,
  coalesce(sepal_length, (SELECT avg(sepal_length) FROM flower_samples)) AS sepal_length,
  coalesce(sepal_width, (SELECT avg(sepal_width) FROM flower_samples)) AS sepal_width,
  coalesce(petal_length, (SELECT avg(petal_length) FROM flower_samples)) AS petal_length,
  coalesce(petal_width, (SELECT quantile_cont(petal_width, 0.5) FROM flower_samples)) AS petal_width,
  species
FROM flower_samples
