-- with: document_lines
SELECT token, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM document_lines) GROUP BY token
