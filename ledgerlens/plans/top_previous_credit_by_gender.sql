-- The five applicants per gender with the largest total earlier credit.
SELECT CODE_GENDER, CAST(rank AS INTEGER) AS rank, customer_id, total_prev_credit FROM (
    SELECT a.CODE_GENDER, t.customer_id, CAST(t.total AS DECIMAL(24,2)) AS total_prev_credit,
           ROW_NUMBER() OVER (PARTITION BY a.CODE_GENDER ORDER BY t.total DESC, t.customer_id) AS rank
    FROM (SELECT customer_id, SUM(credit_amount) AS total FROM previous_application GROUP BY customer_id) t
    JOIN application_train a ON a.customer_id = t.customer_id
    WHERE t.total IS NOT NULL
) WHERE rank <= 5
