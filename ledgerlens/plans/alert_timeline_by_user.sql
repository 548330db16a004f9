-- Every alert in time order per user with the number of distinct rules hit so far.
WITH a AS (
WITH e AS (
    SELECT t.txn_id, t.user_id, t.txn_amount, t.transaction_type, t.txn_timestamp,
           u.user_age, u.user_income, u.occupation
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
), f AS (
    SELECT e.*, s.s30, s.c24, s.w7 FROM e JOIN s ON e.txn_id = s.txn_id
)
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'rolling_volume_30d' AS rule_name,
       CAST(CAST(s30 AS DECIMAL(14,2)) AS DOUBLE) AS feature_value
FROM f WHERE s30 >= 10000
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'large_single_txn', CAST(NULL AS DOUBLE)
FROM f WHERE txn_amount >= 5000
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'income_ratio',
       CASE WHEN user_income <> 0 THEN CAST(txn_amount AS DOUBLE) / CAST(user_income AS DOUBLE) END
FROM f WHERE user_income IS NOT NULL AND user_income >= 0 AND txn_amount > 0.25 * user_income
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'velocity_24h', CAST(c24 AS DOUBLE)
FROM f WHERE c24 >= 5
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'unemployed_spend', CAST(NULL AS DOUBLE)
FROM f WHERE occupation = 'unemployed' AND txn_amount >= 1000
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'withdrawal_spike_7d',
       CAST(CAST(w7 AS DECIMAL(14,2)) AS DOUBLE)
FROM f WHERE transaction_type = 'withdrawal' AND w7 >= 3000
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'senior_transfer', CAST(NULL AS DOUBLE)
FROM f WHERE user_age >= 65 AND transaction_type = 'transfer' AND txn_amount >= 2000
), first_ts AS (
    SELECT user_id, rule_name, MIN(txn_timestamp) AS f_ts FROM a GROUP BY user_id, rule_name
), firsts AS (
    SELECT f.user_id, f.rule_name, f.f_ts, MIN(a.txn_id) AS f_id
    FROM first_ts f JOIN a ON a.user_id = f.user_id AND a.rule_name = f.rule_name AND a.txn_timestamp = f.f_ts
    GROUP BY f.user_id, f.rule_name, f.f_ts
)
SELECT a.user_id, a.txn_timestamp, a.txn_id, a.rule_name, a.feature_value,
       CAST((SELECT COUNT(*) FROM firsts h WHERE h.user_id = a.user_id
              AND (h.f_ts < a.txn_timestamp OR (h.f_ts = a.txn_timestamp AND h.f_id <= a.txn_id))) AS BIGINT)
           AS rules_hit_so_far
FROM a
ORDER BY a.user_id, a.txn_timestamp, a.txn_id, a.rule_name
