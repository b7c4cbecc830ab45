-- The mart's declared checks with their failure counts.
WITH c AS (
  SELECT 'sample_id_unique' AS check_name,
         (SELECT count(*) FROM flower_samples WHERE sample_id IN
            (SELECT sample_id FROM flower_samples GROUP BY sample_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'species_accepted', (SELECT count(*) FROM flower_samples
         WHERE species IS NOT NULL AND species NOT IN ('alba', 'lutea', 'rubra'))
  UNION ALL SELECT 'measure_range', (SELECT count(*) FROM flower_samples WHERE
         (sepal_length IS NOT NULL AND (sepal_length <= 0 OR sepal_length > 30)) OR
         (sepal_width IS NOT NULL AND (sepal_width <= 0 OR sepal_width > 30)) OR
         (petal_length IS NOT NULL AND (petal_length <= 0 OR petal_length > 30)) OR
         (petal_width IS NOT NULL AND (petal_width <= 0 OR petal_width > 30)))
  UNION ALL SELECT 'measure_not_null_share',
         (SELECT (CAST(count(sepal_length) AS DOUBLE) / count(*) < 0.95)::INTEGER FROM flower_samples)
       + (SELECT (CAST(count(sepal_width) AS DOUBLE) / count(*) < 0.95)::INTEGER FROM flower_samples)
       + (SELECT (CAST(count(petal_length) AS DOUBLE) / count(*) < 0.95)::INTEGER FROM flower_samples)
       + (SELECT (CAST(count(petal_width) AS DOUBLE) / count(*) < 0.95)::INTEGER FROM flower_samples)
  UNION ALL SELECT 'label_not_null', (SELECT count(*) FROM flower_samples WHERE species IS NULL)
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
