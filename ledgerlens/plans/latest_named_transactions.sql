-- The twenty latest transactions of known users with their names.
SELECT t.txn_id, u.first_name, u.last_name, t.txn_amount, t.transaction_type, t.txn_timestamp
FROM transactions t JOIN users u ON t.user_id = u.user_id
ORDER BY t.txn_timestamp DESC, t.txn_id ASC LIMIT 20
