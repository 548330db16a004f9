-- Valid new feed transactions, the first version of each txn_id.
WITH tc AS (
    SELECT t.*, list_filter([
        CASE WHEN t.user_id IS NULL THEN 'not_null:user_id' END,
        CASE WHEN t.txn_id IS NULL THEN 'not_null:txn_id' END,
        CASE WHEN t.txn_amount IS NULL THEN 'not_null:txn_amount' END,
        CASE WHEN t.txn_timestamp IS NULL THEN 'not_null:txn_timestamp' END,
        CASE WHEN length(t.user_id) > 20 THEN 'too_long:user_id' END,
        CASE WHEN length(t.txn_id) > 50 THEN 'too_long:txn_id' END,
        CASE WHEN length(t.transaction_type) > 20 THEN 'too_long:transaction_type' END,
        CASE WHEN abs(t.txn_amount) >= 10000000000 THEN 'bad_type:txn_amount' END,
        CASE WHEN t.txn_amount < 0 THEN 'check:txn_amount' END,
        CASE WHEN t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
             THEN 'foreign_key:user_id' END
    ], lambda x: x IS NOT NULL) AS v
    FROM txn_feed t
), valid AS (
    SELECT * FROM tc WHERE len(v) = 0 AND txn_id NOT IN (SELECT txn_id FROM transactions)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at ASC NULLS FIRST, txn_timestamp ASC NULLS FIRST, txn_amount ASC NULLS FIRST, user_id ASC NULLS FIRST, transaction_type ASC NULLS FIRST) AS rn FROM valid
)
SELECT txn_id, user_id, CAST(txn_amount AS DECIMAL(12,2)) AS txn_amount, transaction_type, txn_timestamp
FROM ranked WHERE rn = 1
