-- Food-and-nutrient rows with publication year, level and normalised value.
WITH rows AS (
  SELECT fdcId, description, dataType, foodCategory, publishedDate,
         n.nutrientName AS nutrientName, n."value" AS nutrientValue, n.unitName AS nutrientUnit
  FROM (SELECT *, unnest(foodNutrients) AS n FROM food_records)
), stats AS (
  SELECT nutrientName, min(nutrientValue) AS lo, max(nutrientValue) AS hi FROM rows GROUP BY nutrientName
), ymd AS (
  SELECT r.*, s.lo, s.hi,
    TRY_CAST(coalesce(nullif(regexp_extract(publishedDate, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 1), ''),
                      nullif(regexp_extract(publishedDate, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}$', 1), '')) AS INTEGER) AS yy,
    TRY_CAST(coalesce(nullif(regexp_extract(publishedDate, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 2), ''),
                      nullif(regexp_extract(publishedDate, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}$', 2), '')) AS INTEGER) AS mm,
    TRY_CAST(coalesce(nullif(regexp_extract(publishedDate, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 3), ''),
                      nullif(regexp_extract(publishedDate, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}$', 3), '')) AS INTEGER) AS dd
  FROM rows r LEFT JOIN stats s ON s.nutrientName IS NOT DISTINCT FROM r.nutrientName
)
SELECT fdcId, description, dataType, foodCategory, publishedDate, nutrientName, nutrientValue, nutrientUnit,
  CAST(CASE WHEN yy IS NOT NULL AND mm BETWEEN 1 AND 12 THEN
    CASE WHEN dd >= 1 AND dd <= day(last_day(make_date(yy, mm, 1))) THEN yy END END AS INTEGER) AS publicationYear,
  CASE WHEN nutrientValue > 50 THEN 'High' WHEN nutrientValue > 10 THEN 'Medium' ELSE 'Low' END AS nutrientLevel,
  CASE WHEN hi - lo IS NULL OR hi - lo = 0 THEN 0.0 ELSE (nutrientValue - lo) / (hi - lo) END AS normalizedNutrientValue
FROM ymd
