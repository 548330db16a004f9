-- Rows of each loan table; a complete load writes all of them.
SELECT 'application_train' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) AS BIGINT) AS rows_written FROM application_train
UNION ALL SELECT 'previous_application', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM previous_application
UNION ALL SELECT 'bureau', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM bureau
UNION ALL SELECT 'installments_payments', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM installments_payments
