-- Per customer: credits at other lenders and their activity.
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS bureau_credits,
       CAST(SUM(CASE WHEN is_active THEN 1 ELSE 0 END) AS BIGINT) AS active_credits,
       CAST(SUM(CASE WHEN is_active AND opened_days_ago <= 730 THEN 1 ELSE 0 END) AS BIGINT) AS active_last_2y,
       CAST(COALESCE(SUM(prolongations), 0) AS BIGINT) AS total_prolongations
FROM bureau GROUP BY customer_id
