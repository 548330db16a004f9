-- Summary statistics of transaction amounts with linearly interpolated quartiles.
WITH s AS (
    SELECT CAST(COUNT(txn_amount) AS DOUBLE) AS n, CAST(SUM(txn_amount) AS DOUBLE) / COUNT(txn_amount) AS mean,
           stddev_samp(CAST(txn_amount AS DOUBLE)) AS std, CAST(MIN(txn_amount) AS DOUBLE) AS mn,
           quantile_cont(CAST(txn_amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(txn_amount AS DOUBLE), 0.5) AS q2,
           quantile_cont(CAST(txn_amount AS DOUBLE), 0.75) AS q3, CAST(MAX(txn_amount) AS DOUBLE) AS mx
    FROM transactions
)
SELECT 'count' AS statistic, n AS value FROM s UNION ALL SELECT 'mean', mean FROM s
UNION ALL SELECT 'std', std FROM s UNION ALL SELECT 'min', mn FROM s
UNION ALL SELECT '25%', q1 FROM s UNION ALL SELECT '50%', q2 FROM s
UNION ALL SELECT '75%', q3 FROM s UNION ALL SELECT 'max', mx FROM s
