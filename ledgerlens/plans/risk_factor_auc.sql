-- The rank-sum form of the area under the curve, with mean ranks for equal values.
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
), f AS (
    SELECT a.TARGET, a.credit_amount, coalesce(prev_count, 0) AS prev_count, coalesce(prev_approved, 0) AS prev_approved,
           prev_credit_total, coalesce(active_last_2y, 0) AS active_last_2y, coalesce(total_prolongations, 0) AS total_prolongations,
           coalesce(delay, 0) AS avg_payment_delay
    FROM application_train a LEFT JOIN p USING (customer_id) LEFT JOIN b USING (customer_id) LEFT JOIN d USING (customer_id)
), v AS (
    SELECT TARGET, unnest([
        {'feature': 'credit_amount', 'value': credit_amount::DOUBLE}, {'feature': 'prev_count', 'value': prev_count},
        {'feature': 'prev_approved', 'value': prev_approved}, {'feature': 'prev_credit_total', 'value': prev_credit_total},
        {'feature': 'active_last_2y', 'value': active_last_2y}, {'feature': 'total_prolongations', 'value': total_prolongations},
        {'feature': 'avg_payment_delay', 'value': round(avg_payment_delay, 6)},
        {'feature': 'instability_score', 'value': round(2 * active_last_2y + 5 * total_prolongations + 3 * avg_payment_delay, 6)}
    ], recursive := true) FROM f
), r AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
    FROM v WHERE value IS NOT NULL
)
SELECT feature, count(*) AS applicants, count(*) FILTER (TARGET = 1) AS defaulters,
       (sum(place) FILTER (TARGET = 1) - defaulters * (defaulters + 1) / 2) / nullif(defaulters * (applicants - defaulters), 0) AS auc
FROM r GROUP BY feature
