-- The all-or-nothing daily load: rows received, violating and inserted per table.
WITH uf AS (
    SELECT *, NULLIF(regexp_replace(user_id, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS b_uid, NULLIF(regexp_replace(first_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS b_first, NULLIF(regexp_replace(last_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS b_last,
           NULLIF(regexp_replace(user_age, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS b_age, NULLIF(regexp_replace(user_income, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS b_income, NULLIF(regexp_replace(occupation, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '') AS b_occ
    FROM user_feed WHERE request_type = 'open'
), up AS (
    SELECT *,
           CASE WHEN regexp_matches(b_age, '^[+-]?[0-9]+$') THEN TRY_CAST(b_age AS INTEGER) END AS p_age,
           CASE WHEN regexp_matches(b_income, '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(b_income AS DECIMAL(12,2)) END AS p_income
    FROM uf
), uc AS (
    SELECT *, list_filter([
        CASE WHEN b_uid IS NULL THEN 'not_null:user_id' END,
        CASE WHEN b_first IS NULL THEN 'not_null:first_name' END,
        CASE WHEN b_last IS NULL THEN 'not_null:last_name' END,
        CASE WHEN length(user_id) > 20 THEN 'too_long:user_id' END,
        CASE WHEN length(first_name) > 50 THEN 'too_long:first_name' END,
        CASE WHEN length(last_name) > 50 THEN 'too_long:last_name' END,
        CASE WHEN length(occupation) > 20 THEN 'too_long:occupation' END,
        CASE WHEN b_age IS NOT NULL AND p_age IS NULL THEN 'bad_type:user_age' END,
        CASE WHEN b_income IS NOT NULL AND p_income IS NULL THEN 'bad_type:user_income' END,
        CASE WHEN p_age < 18 THEN 'check:user_age' END,
        CASE WHEN b_occ IS NOT NULL AND occupation NOT IN ('employee', 'unemployed', 'retired') THEN 'check:occupation' END
    ], lambda x: x IS NOT NULL) AS v
    FROM up
), known AS (SELECT user_id FROM users UNION SELECT user_id FROM uc WHERE len(v) = 0), tc AS (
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
        CASE WHEN t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT user_id FROM known WHERE user_id IS NOT NULL)
             THEN 'foreign_key:user_id' END
    ], lambda x: x IS NOT NULL) AS v
    FROM txn_feed t
), stats AS (
    SELECT (SELECT COUNT(*) FROM uc WHERE len(v) > 0) + (SELECT COUNT(*) FROM tc WHERE len(v) > 0) AS bad
), nu AS (
    SELECT COUNT(DISTINCT user_id) AS n FROM uc WHERE user_id NOT IN (SELECT user_id FROM users)
), nt AS (
    SELECT COUNT(DISTINCT txn_id) AS n FROM tc WHERE txn_id NOT IN (SELECT txn_id FROM transactions)
)
SELECT 'users' AS table_name, CAST((SELECT COUNT(*) FROM uc) AS BIGINT) AS rows_received,
       CAST((SELECT COUNT(*) FROM uc WHERE len(v) > 0) AS BIGINT) AS rows_violating,
       CAST(CASE WHEN (SELECT bad FROM stats) = 0 THEN (SELECT n FROM nu) ELSE 0 END AS BIGINT) AS rows_inserted
UNION ALL
SELECT 'transactions', CAST((SELECT COUNT(*) FROM tc) AS BIGINT),
       CAST((SELECT COUNT(*) FROM tc WHERE len(v) > 0) AS BIGINT),
       CAST(CASE WHEN (SELECT bad FROM stats) = 0 THEN (SELECT n FROM nt) ELSE 0 END AS BIGINT)
