-- Transfers of at least 2,000 by users aged 65 or more.
SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
       t.txn_amount, t.transaction_type, t.txn_timestamp
FROM transactions t JOIN users u ON t.user_id = u.user_id
WHERE u.user_age >= 65 AND t.transaction_type = 'transfer' AND t.txn_amount >= 2000
