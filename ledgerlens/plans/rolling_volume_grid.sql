WITH joined AS (
    SELECT t.* FROM transactions t JOIN users u ON t.user_id = u.user_id
),
windows AS (SELECT unnest([7, 14, 30, 60, 90]) AS window_days),
limits AS (SELECT unnest([5000, 10000, 15000, 20000, 50000])::DECIMAL(14, 2) AS threshold),
-- Running totals per user; a window's total is the total here less the one just before it.
running AS (
    SELECT user_id, txn_id, txn_timestamp,
           sum(txn_amount) OVER (PARTITION BY user_id ORDER BY txn_timestamp, txn_id
                                 ROWS UNBOUNDED PRECEDING) AS total
    FROM joined
),
instants AS (SELECT user_id, txn_timestamp, max(total) AS total FROM running GROUP BY ALL),
sums AS (
    SELECT r.user_id, r.window_days, r.total - coalesce(i.total, 0) AS window_total
    FROM (SELECT *, txn_timestamp - to_days(window_days) AS until FROM running, windows) r
    ASOF LEFT JOIN instants i ON r.user_id = i.user_id AND r.until >= i.txn_timestamp
)
SELECT w.window_days::INT AS window_days, l.threshold,
       count(s.user_id) AS flagged_rows, count(DISTINCT s.user_id) AS flagged_users
FROM windows w CROSS JOIN limits l
LEFT JOIN sums s ON s.window_days = w.window_days AND s.window_total >= l.threshold
GROUP BY ALL
