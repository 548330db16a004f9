-- The fifth or later transaction of a user within a trailing 24 hours.
WITH e AS (
    SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
           t.txn_amount, t.transaction_type, t.txn_timestamp
    FROM transactions t JOIN users u ON t.user_id = u.user_id
), s AS (
    SELECT a.txn_id, COUNT(*) AS n
    FROM e a JOIN transactions b
      ON b.user_id = a.user_id
     AND b.txn_timestamp > a.txn_timestamp - INTERVAL 24 HOUR
     AND (b.txn_timestamp < a.txn_timestamp OR (b.txn_timestamp = a.txn_timestamp AND b.txn_id <= a.txn_id))
    GROUP BY a.txn_id
)
SELECT e.*, CAST(s.n AS BIGINT) AS txn_count_24h
FROM e JOIN s ON e.txn_id = s.txn_id
WHERE s.n >= 5
