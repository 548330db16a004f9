-- Applicants above the 0.75 credit quantile paying over 30 days late on average, per gender.
WITH q AS (
    SELECT quantile_cont(CAST(credit_amount AS DOUBLE), 0.75) AS q FROM application_train
    WHERE credit_amount IS NOT NULL
), d AS (
    SELECT customer_id, AVG(GREATEST(paid_day - due_day, 0)) AS delay
    FROM installments_payments WHERE paid_day IS NOT NULL GROUP BY customer_id
)
SELECT a.CODE_GENDER, CAST(COUNT(*) AS BIGINT) AS customers,
       100.0 * CAST(SUM(CASE WHEN a.TARGET = 1 THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
           AS default_rate_pct,
       AVG(d.delay) AS avg_days_late
FROM application_train a, q, d
WHERE a.customer_id = d.customer_id AND a.credit_amount > q.q AND d.delay > 30
GROUP BY a.CODE_GENDER
