-- Case-sensitive counts of words made only of ASCII letters.
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word FROM documents
) WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY word
