-- The ten latest transactions, ties by txn_id.
SELECT txn_id, user_id, txn_amount, transaction_type, txn_timestamp
FROM transactions ORDER BY txn_timestamp DESC, txn_id ASC LIMIT 10
