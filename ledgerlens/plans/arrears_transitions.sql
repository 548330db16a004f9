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
    SELECT customer_id, prev_id, min(due) AS due, min(paid_day) FILTER (total >= whole) AS settled_day
    FROM (SELECT *, max(amount) OVER (PARTITION BY customer_id, prev_id, installment_no) AS whole FROM running)
    GROUP BY customer_id, prev_id, installment_no
),
reviews AS (
    SELECT customer_id, prev_id, d, bool_and(coalesce(settled_day <= d, false)) AS repaid,
           coalesce(d - min(due) FILTER (due <= d AND coalesce(settled_day > d, true)), 0) AS age
    FROM instalments, (SELECT -30 * unnest(range(0, 200)) AS d)
    GROUP BY customer_id, prev_id, d HAVING min(due) <= d
),
stages AS (
    SELECT customer_id, prev_id, d, CASE WHEN repaid THEN 'repaid' WHEN age = 0 THEN 'current' WHEN age <= 30 THEN '1-30'
        WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS stage
    FROM reviews
),
moves AS (
    SELECT a.stage AS from_stage, b.stage AS to_stage, count(*) AS loan_months
    FROM stages a JOIN stages b ON b.customer_id IS NOT DISTINCT FROM a.customer_id
        AND b.prev_id IS NOT DISTINCT FROM a.prev_id AND b.d = a.d + 30
    WHERE a.stage <> 'repaid' GROUP BY ALL
)
SELECT from_stage, to_stage, loan_months, 100.0::DOUBLE * loan_months / sum(loan_months) OVER (PARTITION BY from_stage) AS share_pct
FROM moves
