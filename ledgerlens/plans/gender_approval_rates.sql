-- Applicants with earlier applications per gender and the approved share of those applications.
SELECT a.CODE_GENDER, CAST(COUNT(DISTINCT p.customer_id) AS BIGINT) AS customers_with_previous,
       CAST(COUNT(*) AS BIGINT) AS previous_applications,
       100.0 * CAST(SUM(CASE WHEN p.status = 'Approved' THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
           AS approval_rate_pct
FROM previous_application p JOIN application_train a ON p.customer_id = a.customer_id
GROUP BY a.CODE_GENDER
