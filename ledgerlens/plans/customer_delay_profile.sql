-- Per customer: installment rows, paid rows, clipped and signed delays.
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS installment_rows, CAST(COUNT(paid_day) AS BIGINT) AS paid_rows,
       AVG(CASE WHEN paid_day IS NOT NULL THEN GREATEST(paid_day - due_day, 0) END) AS avg_days_late,
       CAST(MAX(CASE WHEN paid_day IS NOT NULL THEN GREATEST(paid_day - due_day, 0) END) AS INTEGER) AS max_days_late,
       AVG(paid_day - due_day) AS avg_signed_delay
FROM installments_payments GROUP BY customer_id
