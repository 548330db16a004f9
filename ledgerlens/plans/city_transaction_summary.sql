-- Per stored city value: transaction total, high-value count and users.
WITH p AS (
    SELECT user_id, SUM(txn_amount) AS amount, SUM(CASE WHEN txn_amount > 200 THEN 1 ELSE 0 END) AS high
    FROM transactions GROUP BY user_id
)
SELECT u.city, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(COALESCE(SUM(p.high), 0) AS BIGINT) AS high_value_count, CAST(COUNT(*) AS BIGINT) AS user_count
FROM users u LEFT JOIN p ON u.user_id = p.user_id
GROUP BY u.city
