-- Transactions above a quarter of the user's yearly income, compared in decimal.
SELECT t.txn_id, t.user_id, u.first_name, u.last_name, u.user_age, u.user_income, u.occupation,
       t.txn_amount, t.transaction_type, t.txn_timestamp,
       CASE WHEN u.user_income <> 0 THEN CAST(t.txn_amount AS DOUBLE) / CAST(u.user_income AS DOUBLE) END
           AS amount_to_income_ratio
FROM transactions t JOIN users u ON t.user_id = u.user_id
WHERE u.user_income IS NOT NULL AND u.user_income >= 0 AND t.txn_amount > 0.25 * u.user_income
