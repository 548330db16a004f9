-- Sign counts, parity sums and extremes of signed payment delays.
WITH d AS (SELECT paid_day - due_day AS v FROM installments_payments WHERE paid_day IS NOT NULL)
SELECT CAST(COUNT(*) FILTER (WHERE v > 0) AS BIGINT) AS positive_count,
       CAST(COUNT(*) FILTER (WHERE v < 0) AS BIGINT) AS negative_count,
       CAST(COUNT(*) FILTER (WHERE v = 0) AS BIGINT) AS zero_count,
       CAST(COALESCE(SUM(v) FILTER (WHERE ((v % 2) + 2) % 2 = 0), 0) AS BIGINT) AS even_sum,
       CAST(COALESCE(SUM(v) FILTER (WHERE ((v % 2) + 2) % 2 = 1), 0) AS BIGINT) AS odd_sum,
       CAST(MAX(v) AS INTEGER) AS max_value, CAST(MIN(v) AS INTEGER) AS min_value
FROM d
