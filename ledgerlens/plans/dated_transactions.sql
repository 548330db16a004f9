-- Transactions with their calendar date.
SELECT txn_id, user_id, txn_amount, transaction_type, txn_timestamp, CAST(txn_timestamp AS DATE) AS txn_date
FROM transactions
