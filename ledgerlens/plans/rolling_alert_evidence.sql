WITH joined AS (
    SELECT t.* FROM transactions t JOIN users u ON t.user_id = u.user_id
),
ordered AS (
    SELECT *, row_number() OVER w AS place, sum(txn_amount) OVER w AS total
    FROM joined
    WINDOW w AS (PARTITION BY user_id ORDER BY txn_timestamp, txn_id ROWS UNBOUNDED PRECEDING)
),
instants AS (SELECT user_id, txn_timestamp, max(place) AS place, max(total) AS total FROM ordered GROUP BY ALL),
-- An alert's window holds the places after ``before`` up to its own.
alerts AS (
    SELECT o.user_id, o.txn_id, o.place, coalesce(i.place, 0) AS before
    FROM (SELECT *, txn_timestamp - INTERVAL 30 DAY AS until FROM ordered) o
    ASOF LEFT JOIN instants i ON o.user_id = i.user_id AND o.until >= i.txn_timestamp
    WHERE o.total - coalesce(i.total, 0) >= 10000
)
SELECT o.txn_id, o.user_id, o.txn_amount, o.transaction_type, o.txn_timestamp,
       bool_or(a.place = o.place) AS is_alert, count(*) AS alert_count, arg_min(a.txn_id, a.place) AS first_alert_id
FROM ordered o JOIN alerts a ON o.user_id = a.user_id AND o.place > a.before AND o.place <= a.place
GROUP BY ALL
