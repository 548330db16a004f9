-- Every transaction of a known user with the user's profile.
SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
       t.txn_amount, t.transaction_type, t.txn_timestamp
FROM transactions t
JOIN users u ON t.user_id = u.user_id
