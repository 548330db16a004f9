WITH days AS (
    SELECT customer_id, prev_id, installment_no, paid_day, min(due_day) AS due, max(amount_due) AS amount,
           coalesce(sum(amount_paid) FILTER (paid_day IS NOT NULL), 0) AS paid
    FROM (SELECT DISTINCT * FROM installments_payments) GROUP BY ALL
),
running AS (
    SELECT *, sum(paid) OVER (PARTITION BY customer_id, prev_id, installment_no ORDER BY paid_day NULLS LAST) AS total
    FROM days
),
instalments AS (
    SELECT customer_id, min(due) AS due, min(paid_day) FILTER (total >= whole) AS settled_day
    FROM (SELECT *, max(amount) OVER (PARTITION BY customer_id, prev_id, installment_no) AS whole FROM running)
    GROUP BY customer_id, prev_id, installment_no
),
lasted AS (
    SELECT a.TARGET, greatest(coalesce(settled_day, 0) - due, 0) AS days_late, settled_day IS NOT NULL AS is_settled
    FROM instalments i JOIN application_train a USING (customer_id)
),
counts AS (
    SELECT d.TARGET, d.days_late, count(*) AS at_risk, count(*) FILTER (l.is_settled AND l.days_late = d.days_late) AS settled
    FROM (SELECT DISTINCT TARGET, days_late FROM lasted WHERE is_settled) d
    JOIN lasted l ON l.TARGET = d.TARGET AND l.days_late >= d.days_late
    GROUP BY ALL
)
SELECT TARGET, days_late::INT AS days_late, at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY TARGET ORDER BY days_late) AS still_open_share
FROM counts
