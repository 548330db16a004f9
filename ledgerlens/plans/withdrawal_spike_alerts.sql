-- Withdrawals whose trailing 7-day withdrawal total reaches 3,000.
WITH w AS (
    SELECT * FROM transactions WHERE transaction_type = 'withdrawal'
), e AS (
    SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
           t.txn_amount, t.transaction_type, t.txn_timestamp
    FROM w t JOIN users u ON t.user_id = u.user_id
), s AS (
    SELECT a.txn_id, SUM(b.txn_amount) AS total
    FROM e a JOIN w b
      ON b.user_id = a.user_id
     AND b.txn_timestamp > a.txn_timestamp - INTERVAL 7 DAY
     AND (b.txn_timestamp < a.txn_timestamp OR (b.txn_timestamp = a.txn_timestamp AND b.txn_id <= a.txn_id))
    GROUP BY a.txn_id
)
SELECT e.*, CAST(s.total AS DECIMAL(14,2)) AS withdrawal_sum_7d
FROM e JOIN s ON e.txn_id = s.txn_id
WHERE s.total >= 3000
