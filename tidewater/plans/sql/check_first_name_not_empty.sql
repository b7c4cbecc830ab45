-- Dump rows whose first name is blank.
SELECT Id, dump_date, FirstName FROM customer_dumps
WHERE regexp_replace(FirstName, '^\s+|\s+$', '', 'g') = ''
