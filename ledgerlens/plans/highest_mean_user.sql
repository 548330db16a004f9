-- The user with the highest rounded mean amount, ties to the smallest id.
WITH c AS (
    SELECT user_id, CAST(SUM(txn_amount) * 100 AS HUGEINT) AS s, COUNT(txn_amount) AS n, COUNT(*) AS rows_n
    FROM transactions GROUP BY user_id
), m AS (
    SELECT user_id, CAST(sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) AS DOUBLE) / 10 AS mean_amount, rows_n FROM c
)
SELECT user_id, mean_amount FROM m ORDER BY mean_amount DESC, user_id LIMIT 1
