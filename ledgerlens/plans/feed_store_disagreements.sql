-- Distinct disagreeing rows between re-sent feed rows and stored rows.
WITH f AS (
    SELECT DISTINCT txn_id, user_id, CAST(txn_amount AS DECIMAL(16,2)) AS txn_amount, transaction_type, txn_timestamp
    FROM txn_feed WHERE txn_id IN (SELECT txn_id FROM transactions)
), s AS (
    SELECT txn_id, user_id, CAST(txn_amount AS DECIMAL(16,2)) AS txn_amount, transaction_type, txn_timestamp
    FROM transactions WHERE txn_id IN (SELECT txn_id FROM txn_feed)
)
SELECT 'feed_only' AS side, * FROM (SELECT * FROM f EXCEPT SELECT * FROM s)
UNION ALL
SELECT 'store_only', * FROM (SELECT * FROM s EXCEPT SELECT * FROM f)
