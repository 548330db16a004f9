WITH pairs AS (
    SELECT d.txn_id, d.user_id, d.txn_amount, d.txn_timestamp, w.txn_id AS by_id, w.txn_timestamp AS by_time,
           row_number() OVER o AS n, sum(w.txn_amount) OVER o AS total
    FROM transactions d JOIN transactions w ON w.user_id = d.user_id
        AND (w.txn_timestamp, w.txn_id) > (d.txn_timestamp, d.txn_id)
        AND w.txn_timestamp <= d.txn_timestamp + INTERVAL 48 HOUR
    WHERE d.transaction_type = 'deposit' AND d.txn_amount > 0 AND w.transaction_type = 'withdrawal'
    WINDOW o AS (PARTITION BY d.txn_id ORDER BY w.txn_timestamp, w.txn_id ROWS UNBOUNDED PRECEDING)
)
SELECT txn_id, user_id, txn_amount, txn_timestamp, arg_min(by_id, n) AS drained_by, arg_min(by_time, n) AS drained_at,
       min(n) AS withdrawal_count, arg_min(total, n)::DECIMAL(24, 2) AS withdrawn_total
FROM pairs WHERE total >= txn_amount
GROUP BY ALL
