-- Single transactions of at least 5,000 by known users.
SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
       t.txn_amount, t.transaction_type, t.txn_timestamp, 'large_single_txn' AS rule_name
FROM transactions t JOIN users u ON t.user_id = u.user_id
WHERE t.txn_amount >= 5000
