-- Rows removed when closing accounts: the users and all of their transactions.
WITH closed AS (SELECT DISTINCT user_id FROM user_feed WHERE request_type = 'close' AND user_id IS NOT NULL)
SELECT 'users' AS source_table, user_id AS record_key, user_id FROM users WHERE user_id IN (SELECT user_id FROM closed)
UNION ALL
SELECT 'transactions', txn_id, user_id FROM transactions WHERE user_id IN (SELECT user_id FROM closed)
