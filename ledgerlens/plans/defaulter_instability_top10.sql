-- The ten defaulters with the highest instability score.
WITH b AS (
    SELECT customer_id,
           SUM(CASE WHEN is_active AND opened_days_ago <= 730 THEN 1 ELSE 0 END) AS active_last_2y,
           COALESCE(SUM(prolongations), 0) AS total_prolongations
    FROM bureau GROUP BY customer_id
), d AS (
    SELECT customer_id, AVG(GREATEST(paid_day - due_day, 0)) AS delay
    FROM installments_payments WHERE paid_day IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT a.customer_id,
           CAST(COALESCE(b.active_last_2y, 0) AS BIGINT) AS active_last_2y,
           CAST(COALESCE(b.total_prolongations, 0) AS BIGINT) AS total_prolongations,
           COALESCE(d.delay, 0.0) AS avg_payment_delay
    FROM application_train a LEFT JOIN b ON a.customer_id = b.customer_id
    LEFT JOIN d ON a.customer_id = d.customer_id
    WHERE a.TARGET = 1
), scored AS (
    SELECT *, 2.0 * active_last_2y + 5.0 * total_prolongations + 3.0 * avg_payment_delay AS instability_score
    FROM s
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (ORDER BY instability_score DESC, customer_id) AS INTEGER) AS rank,
       active_last_2y, total_prolongations, avg_payment_delay, CAST(instability_score AS DOUBLE) AS instability_score
FROM scored ORDER BY instability_score DESC, customer_id LIMIT 10
