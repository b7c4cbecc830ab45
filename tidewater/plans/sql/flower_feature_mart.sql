-- Flower feature mart: bins, scalings, log, median flag, z-score, pair features and label codes.
WITH s AS (
  SELECT sample_id, CAST(sepal_length AS DOUBLE) AS sepal_length, CAST(sepal_width AS DOUBLE) AS sepal_width, CAST(petal_length AS DOUBLE) AS petal_length, CAST(petal_width AS DOUBLE) AS petal_width, species FROM flower_samples
), st AS (
  SELECT min(sepal_length) AS sepal_length_min,
    max(sepal_length) AS sepal_length_max,
    max(abs(sepal_length)) AS sepal_length_abs,
    avg(sepal_length) AS sepal_length_mean,
    stddev_samp(sepal_length) AS sepal_length_sd,
    quantile_cont(sepal_length, 0.25) AS sepal_length_q1,
    quantile_cont(sepal_length, 0.5) AS sepal_length_q2,
    quantile_cont(sepal_length, 0.75) AS sepal_length_q3,
    min(sepal_width) AS sepal_width_min,
    max(sepal_width) AS sepal_width_max,
    max(abs(sepal_width)) AS sepal_width_abs,
    avg(sepal_width) AS sepal_width_mean,
    stddev_samp(sepal_width) AS sepal_width_sd,
    quantile_cont(sepal_width, 0.25) AS sepal_width_q1,
    quantile_cont(sepal_width, 0.5) AS sepal_width_q2,
    quantile_cont(sepal_width, 0.75) AS sepal_width_q3,
    min(petal_length) AS petal_length_min,
    max(petal_length) AS petal_length_max,
    max(abs(petal_length)) AS petal_length_abs,
    avg(petal_length) AS petal_length_mean,
    stddev_samp(petal_length) AS petal_length_sd,
    quantile_cont(petal_length, 0.25) AS petal_length_q1,
    quantile_cont(petal_length, 0.5) AS petal_length_q2,
    quantile_cont(petal_length, 0.75) AS petal_length_q3,
    min(petal_width) AS petal_width_min,
    max(petal_width) AS petal_width_max,
    max(abs(petal_width)) AS petal_width_abs,
    avg(petal_width) AS petal_width_mean,
    stddev_samp(petal_width) AS petal_width_sd,
    quantile_cont(petal_width, 0.25) AS petal_width_q1,
    quantile_cont(petal_width, 0.5) AS petal_width_q2,
    quantile_cont(petal_width, 0.75) AS petal_width_q3
  FROM s
), labels_ AS (
  SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT species FROM s WHERE species IS NOT NULL)
)
SELECT s.sample_id,
  s.sepal_length,
  s.sepal_width,
  s.petal_length,
  s.petal_width,
  CAST(ntile(5) OVER (ORDER BY s.sepal_length ASC NULLS LAST, s.sample_id) AS INTEGER) AS sepal_length_quantile_bin,
  CAST(CASE WHEN st.sepal_length_max = st.sepal_length_min THEN NULL WHEN s.sepal_length >= st.sepal_length_max THEN 5 ELSE floor((s.sepal_length - st.sepal_length_min) / ((st.sepal_length_max - st.sepal_length_min) / 4)) + 1 END AS INTEGER) AS sepal_length_uniform_bin,
  CAST(ntile(5) OVER (ORDER BY s.sepal_width ASC NULLS LAST, s.sample_id) AS INTEGER) AS sepal_width_quantile_bin,
  CAST(CASE WHEN st.sepal_width_max = st.sepal_width_min THEN NULL WHEN s.sepal_width >= st.sepal_width_max THEN 5 ELSE floor((s.sepal_width - st.sepal_width_min) / ((st.sepal_width_max - st.sepal_width_min) / 4)) + 1 END AS INTEGER) AS sepal_width_uniform_bin,
  CAST(ntile(5) OVER (ORDER BY s.petal_length ASC NULLS LAST, s.sample_id) AS INTEGER) AS petal_length_quantile_bin,
  CAST(CASE WHEN st.petal_length_max = st.petal_length_min THEN NULL WHEN s.petal_length >= st.petal_length_max THEN 5 ELSE floor((s.petal_length - st.petal_length_min) / ((st.petal_length_max - st.petal_length_min) / 4)) + 1 END AS INTEGER) AS petal_length_uniform_bin,
  CAST(ntile(5) OVER (ORDER BY s.petal_width ASC NULLS LAST, s.sample_id) AS INTEGER) AS petal_width_quantile_bin,
  CAST(CASE WHEN st.petal_width_max = st.petal_width_min THEN NULL WHEN s.petal_width >= st.petal_width_max THEN 5 ELSE floor((s.petal_width - st.petal_width_min) / ((st.petal_width_max - st.petal_width_min) / 4)) + 1 END AS INTEGER) AS petal_width_uniform_bin,
  CASE WHEN st.sepal_length_q3 = st.sepal_length_q1 THEN NULL ELSE (s.sepal_length - st.sepal_length_q2) / (st.sepal_length_q3 - st.sepal_length_q1) END AS sepal_length_robust_scaled,
  CASE WHEN st.sepal_length_abs = 0 THEN NULL ELSE s.sepal_length / st.sepal_length_abs END AS sepal_length_max_absolute_scaled,
  CASE WHEN st.sepal_length_max = st.sepal_length_min THEN NULL ELSE (s.sepal_length - st.sepal_length_min) / (st.sepal_length_max - st.sepal_length_min) END AS sepal_length_max_min_max_scaled,
  CASE WHEN st.sepal_width_q3 = st.sepal_width_q1 THEN NULL ELSE (s.sepal_width - st.sepal_width_q2) / (st.sepal_width_q3 - st.sepal_width_q1) END AS sepal_width_robust_scaled,
  CASE WHEN st.sepal_width_abs = 0 THEN NULL ELSE s.sepal_width / st.sepal_width_abs END AS sepal_width_max_absolute_scaled,
  CASE WHEN st.sepal_width_max = st.sepal_width_min THEN NULL ELSE (s.sepal_width - st.sepal_width_min) / (st.sepal_width_max - st.sepal_width_min) END AS sepal_width_max_min_max_scaled,
  CASE WHEN st.petal_length_q3 = st.petal_length_q1 THEN NULL ELSE (s.petal_length - st.petal_length_q2) / (st.petal_length_q3 - st.petal_length_q1) END AS petal_length_robust_scaled,
  CASE WHEN st.petal_length_abs = 0 THEN NULL ELSE s.petal_length / st.petal_length_abs END AS petal_length_max_absolute_scaled,
  CASE WHEN st.petal_length_max = st.petal_length_min THEN NULL ELSE (s.petal_length - st.petal_length_min) / (st.petal_length_max - st.petal_length_min) END AS petal_length_max_min_max_scaled,
  CASE WHEN st.petal_width_q3 = st.petal_width_q1 THEN NULL ELSE (s.petal_width - st.petal_width_q2) / (st.petal_width_q3 - st.petal_width_q1) END AS petal_width_robust_scaled,
  CASE WHEN st.petal_width_abs = 0 THEN NULL ELSE s.petal_width / st.petal_width_abs END AS petal_width_max_absolute_scaled,
  CASE WHEN st.petal_width_max = st.petal_width_min THEN NULL ELSE (s.petal_width - st.petal_width_min) / (st.petal_width_max - st.petal_width_min) END AS petal_width_max_min_max_scaled,
  CASE WHEN s.sepal_length > 0 THEN log10(s.sepal_length) END AS sepal_length_logged,
  CASE WHEN s.sepal_width > 0 THEN log10(s.sepal_width) END AS sepal_width_logged,
  CASE WHEN s.petal_length > 0 THEN log10(s.petal_length) END AS petal_length_logged,
  CASE WHEN s.petal_width > 0 THEN log10(s.petal_width) END AS petal_width_logged,
  CAST(CASE WHEN s.sepal_length >= st.sepal_length_q2 THEN 1 ELSE 0 END AS INTEGER) AS sepal_length_binarized,
  CAST(CASE WHEN s.sepal_width >= st.sepal_width_q2 THEN 1 ELSE 0 END AS INTEGER) AS sepal_width_binarized,
  CAST(CASE WHEN s.petal_length >= st.petal_length_q2 THEN 1 ELSE 0 END AS INTEGER) AS petal_length_binarized,
  CAST(CASE WHEN s.petal_width >= st.petal_width_q2 THEN 1 ELSE 0 END AS INTEGER) AS petal_width_binarized,
  CASE WHEN st.sepal_length_sd IS NULL OR st.sepal_length_sd = 0 THEN NULL ELSE (s.sepal_length - st.sepal_length_mean) / st.sepal_length_sd END AS sepal_length_standardized,
  CASE WHEN st.sepal_width_sd IS NULL OR st.sepal_width_sd = 0 THEN NULL ELSE (s.sepal_width - st.sepal_width_mean) / st.sepal_width_sd END AS sepal_width_standardized,
  CASE WHEN st.petal_length_sd IS NULL OR st.petal_length_sd = 0 THEN NULL ELSE (s.petal_length - st.petal_length_mean) / st.petal_length_sd END AS petal_length_standardized,
  CASE WHEN st.petal_width_sd IS NULL OR st.petal_width_sd = 0 THEN NULL ELSE (s.petal_width - st.petal_width_mean) / st.petal_width_sd END AS petal_width_standardized,
  s.sepal_length * s.sepal_width AS sepal_length_x_sepal_width_interaction,
  s.sepal_length + s.sepal_width AS sepal_length_plus_sepal_width_interaction,
  s.sepal_length * s.petal_length AS sepal_length_x_petal_length_interaction,
  s.sepal_length + s.petal_length AS sepal_length_plus_petal_length_interaction,
  s.sepal_length * s.petal_width AS sepal_length_x_petal_width_interaction,
  s.sepal_length + s.petal_width AS sepal_length_plus_petal_width_interaction,
  s.sepal_width * s.petal_length AS sepal_width_x_petal_length_interaction,
  s.sepal_width + s.petal_length AS sepal_width_plus_petal_length_interaction,
  s.sepal_width * s.petal_width AS sepal_width_x_petal_width_interaction,
  s.sepal_width + s.petal_width AS sepal_width_plus_petal_width_interaction,
  s.petal_length * s.petal_width AS petal_length_x_petal_width_interaction,
  s.petal_length + s.petal_width AS petal_length_plus_petal_width_interaction,
  s.species,
  CAST(CASE WHEN s.species IS NULL THEN (SELECT count(*) FROM labels_) ELSE l.code END AS INTEGER) AS species_label_encoded,
  CAST(CASE WHEN s.species = 'alba' THEN 1 ELSE 0 END AS INTEGER) AS is_species__alba,
  CAST(CASE WHEN s.species = 'lutea' THEN 1 ELSE 0 END AS INTEGER) AS is_species__lutea,
  CAST(CASE WHEN s.species = 'rubra' THEN 1 ELSE 0 END AS INTEGER) AS is_species__rubra,
  CAST(CASE WHEN s.species IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_species__
FROM s CROSS JOIN st LEFT JOIN labels_ l ON l.species = s.species
