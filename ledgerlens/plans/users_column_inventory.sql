-- Type and non-null count of every column of users.
SELECT 'user_id' AS column_name, 'string' AS data_type, CAST(COUNT(user_id) AS BIGINT) AS non_null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'first_name', 'string', COUNT(first_name), COUNT(*) FROM users
UNION ALL SELECT 'last_name', 'string', COUNT(last_name), COUNT(*) FROM users
UNION ALL SELECT 'user_age', 'int', COUNT(user_age), COUNT(*) FROM users
UNION ALL SELECT 'user_income', 'decimal(12,2)', COUNT(user_income), COUNT(*) FROM users
UNION ALL SELECT 'occupation', 'string', COUNT(occupation), COUNT(*) FROM users
UNION ALL SELECT 'city', 'string', COUNT(city), COUNT(*) FROM users
