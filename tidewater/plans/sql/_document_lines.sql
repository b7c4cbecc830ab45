-- Lines of each document, numbered from 1.
WITH d AS (
  SELECT doc_id, lang, regexp_split_to_array(text, '\r\n|\r|\n') AS parts,
         CASE WHEN right(text, 1) IN (chr(10), chr(13)) THEN 1 ELSE 0 END AS ends_with_break
  FROM documents WHERE text <> ''
)
SELECT doc_id, lang, CAST(i AS INTEGER) AS line_no, parts[i] AS line
FROM d, range(1, len(parts) - ends_with_break + 1) t(i)
