-- Per user, runs of flagged transactions (the fifth or later within 24 hours) at most 24 hours apart.
WITH e AS (
    SELECT t.txn_id, t.user_id, t.txn_amount, t.txn_timestamp
    FROM transactions t SEMI JOIN users u ON t.user_id = u.user_id
), counted AS (
    SELECT a.txn_id, a.user_id, a.txn_amount, a.txn_timestamp, COUNT(*) AS n
    FROM e a JOIN e b
      ON b.user_id = a.user_id
     AND b.txn_timestamp > a.txn_timestamp - INTERVAL 24 HOUR
     AND (b.txn_timestamp < a.txn_timestamp OR (b.txn_timestamp = a.txn_timestamp AND b.txn_id <= a.txn_id))
    GROUP BY ALL
    HAVING COUNT(*) >= 5
), gaps AS (
    SELECT *, txn_timestamp - LAG(txn_timestamp) OVER w > INTERVAL 24 HOUR AS apart
    FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY txn_timestamp, txn_id)
), runs AS (
    SELECT *, COUNT(*) FILTER (apart) OVER (PARTITION BY user_id ORDER BY txn_timestamp, txn_id) AS run FROM gaps
)
SELECT user_id, MIN(txn_timestamp) AS first_flagged_at, MAX(txn_timestamp) AS last_flagged_at,
       COUNT(*) AS flagged_count, MAX(n) AS max_txn_count_24h, CAST(SUM(txn_amount) AS DECIMAL(24, 2)) AS flagged_amount
FROM runs GROUP BY user_id, run
