-- Payments with a negative amount.
SELECT payment_id, amount FROM payment WHERE NOT (amount >= 0)
