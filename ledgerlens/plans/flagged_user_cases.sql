-- One case row per user with at least one rolling-volume alert.
WITH e AS (
    SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
           t.txn_amount, t.transaction_type, t.txn_timestamp
    FROM transactions t JOIN users u ON t.user_id = u.user_id
), s AS (
    SELECT a.txn_id, SUM(b.txn_amount) AS total
    FROM e a JOIN transactions b
      ON b.user_id = a.user_id
     AND b.txn_timestamp > a.txn_timestamp - INTERVAL 30 DAY
     AND (b.txn_timestamp < a.txn_timestamp OR (b.txn_timestamp = a.txn_timestamp AND b.txn_id <= a.txn_id))
    GROUP BY a.txn_id
), alerts AS (
    SELECT e.*, CAST(s.total AS DECIMAL(14,2)) AS rolling_30d_sum
    FROM e JOIN s ON e.txn_id = s.txn_id
    WHERE s.total >= 10000
)
SELECT user_id, first_name, last_name, CAST(COUNT(*) AS BIGINT) AS flagged_count,
       MIN(txn_timestamp) AS first_flagged_ts, MAX(txn_timestamp) AS last_flagged_ts,
       MAX(rolling_30d_sum) AS max_rolling_30d_sum
FROM alerts GROUP BY user_id, first_name, last_name
