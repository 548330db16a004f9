-- One feature row per applicant from separately aggregated child tables.
WITH p AS (
    SELECT customer_id, COUNT(*) AS prev_count,
           SUM(CASE WHEN status = 'Approved' THEN 1 ELSE 0 END) AS prev_approved,
           SUM(credit_amount) AS prev_credit_total
    FROM previous_application GROUP BY customer_id
), b AS (
    SELECT customer_id, SUM(CASE WHEN is_active AND opened_days_ago <= 730 THEN 1 ELSE 0 END) AS active_last_2y,
           COALESCE(SUM(prolongations), 0) AS total_prolongations
    FROM bureau GROUP BY customer_id
), d AS (
    SELECT customer_id, AVG(GREATEST(paid_day - due_day, 0)) AS delay
    FROM installments_payments WHERE paid_day IS NOT NULL GROUP BY customer_id
)
SELECT a.customer_id, a.TARGET, a.CODE_GENDER, a.NAME_INCOME_TYPE, a.credit_amount,
       CAST(COALESCE(p.prev_count, 0) AS BIGINT) AS prev_count,
       CAST(COALESCE(p.prev_approved, 0) AS BIGINT) AS prev_approved,
       CAST(p.prev_credit_total AS DECIMAL(24,2)) AS prev_credit_total,
       CAST(COALESCE(b.active_last_2y, 0) AS BIGINT) AS active_last_2y,
       CAST(COALESCE(b.total_prolongations, 0) AS BIGINT) AS total_prolongations,
       COALESCE(d.delay, 0.0) AS avg_payment_delay
FROM application_train a
LEFT JOIN p ON a.customer_id = p.customer_id
LEFT JOIN b ON a.customer_id = b.customer_id
LEFT JOIN d ON a.customer_id = d.customer_id
