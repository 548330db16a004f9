"""The five credit-risk questions written as Spark SQL over the loan tables.

``credit_risk_review`` answers each question twice, with the DataFrame plans
of ``ledgerlens.plans.credit`` and with these statements, and reconciles the
two answers row by row.
"""

DEFAULT_RATE_BY_SEGMENT = """
SELECT CODE_GENDER, NAME_INCOME_TYPE, applicants,
       CAST(FLOOR((CAST(defaults AS BIGINT) * 20000 + applicants) / (applicants * 2)) AS DOUBLE) / 100
           AS default_rate_pct,
       CAST(CASE WHEN credit_n > 0 THEN ROUND(credit_sum / CAST(credit_n AS DECIMAL(20,0)), 0) END AS DOUBLE)
           AS avg_credit
FROM (
    SELECT CODE_GENDER, NAME_INCOME_TYPE, COUNT(*) AS applicants, COUNT_IF(TARGET = 1) AS defaults,
           SUM(credit_amount) AS credit_sum, COUNT(credit_amount) AS credit_n
    FROM application_train GROUP BY CODE_GENDER, NAME_INCOME_TYPE
)
"""

APPROVAL_RATE_BY_GENDER = """
SELECT a.CODE_GENDER, COUNT(DISTINCT p.customer_id) AS customers_with_previous,
       COUNT(*) AS previous_applications,
       100.0D * CAST(COUNT_IF(p.status = 'Approved') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS approval_rate_pct
FROM previous_application p JOIN application_train a ON p.customer_id = a.customer_id
GROUP BY a.CODE_GENDER
"""

TOP_PREVIOUS_CREDIT = """
SELECT CODE_GENDER, CAST(rank AS INT) AS rank, customer_id, total_prev_credit FROM (
    SELECT a.CODE_GENDER, t.customer_id, t.total_prev_credit,
           ROW_NUMBER() OVER (PARTITION BY a.CODE_GENDER
                              ORDER BY t.total_prev_credit DESC, t.customer_id ASC) AS rank
    FROM (SELECT customer_id, SUM(credit_amount) AS total_prev_credit
          FROM previous_application GROUP BY customer_id) t
    JOIN application_train a ON a.customer_id = t.customer_id
    WHERE t.total_prev_credit IS NOT NULL
) WHERE rank <= 5
"""

HIGH_RISK_LATE_PAYERS = """
WITH q AS (
    SELECT CAST(PERCENTILE(credit_amount, 0.75) AS DOUBLE) AS q
    FROM application_train WHERE credit_amount IS NOT NULL
), d AS (
    SELECT customer_id, AVG(GREATEST(paid_day - due_day, 0)) AS avg_payment_delay
    FROM installments_payments WHERE paid_day IS NOT NULL GROUP BY customer_id
)
SELECT a.CODE_GENDER, COUNT(*) AS customers,
       100.0D * CAST(COUNT_IF(a.TARGET = 1) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS default_rate_pct,
       AVG(d.avg_payment_delay) AS avg_days_late
FROM application_train a CROSS JOIN q JOIN d ON a.customer_id = d.customer_id
WHERE a.credit_amount > q.q AND d.avg_payment_delay > 30
GROUP BY a.CODE_GENDER
"""

INSTABILITY_SCORE = """
WITH b AS (
    SELECT customer_id, COUNT_IF(is_active AND opened_days_ago <= 730) AS active_last_2y,
           COALESCE(SUM(prolongations), 0) AS total_prolongations
    FROM bureau GROUP BY customer_id
), d AS (
    SELECT customer_id, AVG(GREATEST(paid_day - due_day, 0)) AS avg_payment_delay
    FROM installments_payments WHERE paid_day IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT a.customer_id,
           CAST(COALESCE(b.active_last_2y, 0) AS BIGINT) AS active_last_2y,
           CAST(COALESCE(b.total_prolongations, 0) AS BIGINT) AS total_prolongations,
           COALESCE(d.avg_payment_delay, 0.0D) AS avg_payment_delay
    FROM application_train a LEFT JOIN b ON a.customer_id = b.customer_id
    LEFT JOIN d ON a.customer_id = d.customer_id
    WHERE a.TARGET = 1
), scored AS (
    SELECT *, 2.0D * active_last_2y + 5.0D * total_prolongations + 3.0D * avg_payment_delay AS instability_score
    FROM s
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (ORDER BY instability_score DESC, customer_id ASC) AS INT) AS rank,
       active_last_2y, total_prolongations, avg_payment_delay, instability_score
FROM (SELECT * FROM scored ORDER BY instability_score DESC, customer_id ASC LIMIT 10)
"""

QUESTIONS = {
    "default_rate_by_segment": DEFAULT_RATE_BY_SEGMENT,
    "approval_rate_by_gender": APPROVAL_RATE_BY_GENDER,
    "top_previous_credit": TOP_PREVIOUS_CREDIT,
    "high_risk_late_payers": HIGH_RISK_LATE_PAYERS,
    "instability_score": INSTABILITY_SCORE,
}
