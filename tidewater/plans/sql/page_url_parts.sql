-- Host, path and utm_source of each page URL.
WITH u AS (
  SELECT page_id, url,
         replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
         replace(replace(url, 'http://', ''), 'https://', '') AS p
  FROM pages
)
SELECT page_id, url,
  split_part(split_part(h, '/', 1), '?', 1) AS url_host,
  CASE WHEN p IS NULL THEN NULL WHEN strpos(p, '/') = 0 THEN ''
       ELSE split_part(substr(p, strpos(p, '/') + 1), '?', 1) END AS url_path,
  nullif(regexp_extract(url, '[?&]utm_source=([^&]*)', 1), '') AS utm_source
FROM u
