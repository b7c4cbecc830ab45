-- with: document_lines
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS chars,
       CAST(max(length(line)) AS INTEGER) AS longest, CAST(count(*) FILTER (WHERE length(line) = 0) AS BIGINT) AS empty_lines
FROM document_lines
