-- Users grouped by rounded mean amount.
WITH c AS (
    SELECT user_id, CAST(SUM(txn_amount) * 100 AS HUGEINT) AS s, COUNT(txn_amount) AS n, COUNT(*) AS rows_n
    FROM transactions GROUP BY user_id
), m AS (
    SELECT user_id, CAST(sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) AS DOUBLE) / 10 AS mean_amount, rows_n FROM c
)
SELECT mean_amount, list_sort(list(user_id)) AS user_ids, CAST(COUNT(*) AS BIGINT) AS user_count
FROM m GROUP BY mean_amount
