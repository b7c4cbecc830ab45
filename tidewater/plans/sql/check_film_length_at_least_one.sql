-- Release years with no recorded film length.
SELECT release_year FROM film GROUP BY release_year HAVING count(length) = 0
