-- One row per transaction and history-free rule it meets.
WITH e AS (
    SELECT t.txn_id, t.user_id, t.txn_amount, t.transaction_type, t.txn_timestamp, u.user_age, u.user_income, u.occupation
    FROM transactions t JOIN users u ON t.user_id = u.user_id
)
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'large_single_txn' AS rule_name FROM e WHERE txn_amount >= 5000
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'income_ratio' FROM e
WHERE user_income IS NOT NULL AND user_income >= 0 AND txn_amount > 0.25 * user_income
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'unemployed_spend' FROM e
WHERE occupation = 'unemployed' AND txn_amount >= 1000
UNION ALL
SELECT txn_id, user_id, txn_amount, txn_timestamp, 'senior_transfer' FROM e
WHERE user_age >= 65 AND transaction_type = 'transfer' AND txn_amount >= 2000
