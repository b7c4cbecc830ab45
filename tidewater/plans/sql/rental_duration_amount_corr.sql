-- Correlation and sample covariance of rental length in days and amount paid.
WITH paid AS (
  SELECT rental_id, CAST(sum(amount) AS DOUBLE) AS paid FROM payment GROUP BY rental_id
), pairs AS (
  SELECT epoch_us(r.return_date - r.rental_date) / 86400000000.0 AS days, p.paid
  FROM rental r JOIN paid p ON p.rental_id = r.rental_id
  WHERE r.return_date IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) < 2 OR var_samp(days) = 0 OR var_samp(paid) = 0 THEN NULL
            ELSE corr(days, paid) END AS correlation,
       CASE WHEN count(*) < 2 THEN NULL ELSE covar_samp(days, paid) END AS covariance
FROM pairs
