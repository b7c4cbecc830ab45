-- Payments naming a rental that does not exist.
SELECT p.payment_id, p.rental_id FROM payment p
WHERE p.rental_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
