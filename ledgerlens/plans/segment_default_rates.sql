-- Default rate (2 decimals, halves away from zero) and mean credit (0 decimals) per segment.
SELECT CODE_GENDER, NAME_INCOME_TYPE, CAST(COUNT(*) AS BIGINT) AS applicants,
       CAST((SUM(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) * 20000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
           AS default_rate_pct,
       CASE WHEN COUNT(credit_amount) > 0 THEN CAST(sign(SUM(credit_amount)) * ((2 * abs(CAST(SUM(credit_amount) * 100 AS HUGEINT)) + 100 * COUNT(credit_amount)) // (200 * COUNT(credit_amount))) AS DOUBLE) END AS avg_credit
FROM application_train
GROUP BY CODE_GENDER, NAME_INCOME_TYPE
ORDER BY default_rate_pct DESC, CODE_GENDER, NAME_INCOME_TYPE
