-- All rule features of every enriched transaction, by an explicit self-join.
WITH e AS (
    SELECT t.txn_id, t.user_id, t.txn_amount, t.transaction_type, t.txn_timestamp, u.user_income
    FROM transactions t JOIN users u ON t.user_id = u.user_id
), s AS (
    SELECT a.txn_id,
           SUM(b.txn_amount) AS s30,
           COUNT(*) FILTER (WHERE b.txn_timestamp > a.txn_timestamp - INTERVAL 24 HOUR) AS c24,
           SUM(b.txn_amount) FILTER (WHERE b.txn_timestamp > a.txn_timestamp - INTERVAL 7 DAY
                                       AND b.transaction_type = 'withdrawal') AS w7
    FROM e a JOIN transactions b
      ON b.user_id = a.user_id
     AND b.txn_timestamp > a.txn_timestamp - INTERVAL 30 DAY
     AND (b.txn_timestamp < a.txn_timestamp OR (b.txn_timestamp = a.txn_timestamp AND b.txn_id <= a.txn_id))
    GROUP BY a.txn_id
)
SELECT e.txn_id, e.user_id,
       CAST(s.s30 AS DECIMAL(14,2)) AS rolling_30d_sum,
       CAST(s.c24 AS BIGINT) AS txn_count_24h,
       CASE WHEN e.transaction_type = 'withdrawal' THEN CAST(s.w7 AS DECIMAL(14,2)) END AS withdrawal_sum_7d,
       CASE WHEN e.user_income <> 0 THEN CAST(e.txn_amount AS DOUBLE) / CAST(e.user_income AS DOUBLE) END
           AS amount_to_income_ratio
FROM e JOIN s ON e.txn_id = s.txn_id
