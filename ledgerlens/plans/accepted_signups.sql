-- Valid new open sign-ups, the first version of each user_id.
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
), valid AS (
    SELECT * FROM uc WHERE len(v) = 0 AND user_id NOT IN (SELECT user_id FROM users)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at ASC NULLS FIRST,
        first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, user_age ASC NULLS FIRST, user_income ASC NULLS FIRST,
        occupation ASC NULLS FIRST, city ASC NULLS FIRST, request_type ASC NULLS FIRST) AS rn
    FROM valid
)
SELECT user_id, first_name, last_name, p_age AS user_age, p_income AS user_income, occupation, city
FROM ranked WHERE rn = 1
