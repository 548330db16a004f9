-- Sales totals per return flag and line status.
SELECT l_returnflag, l_linestatus, SUM(l_extendedprice) AS total_sales, AVG(l_quantity) AS avg_quantity,
       CAST(COUNT(*) AS BIGINT) AS line_count, SUM(l_quantity) AS total_quantity,
       CASE WHEN SUM(l_quantity) <> 0 THEN SUM(l_extendedprice) / SUM(l_quantity) END AS sales_per_unit
FROM lineitem GROUP BY l_returnflag, l_linestatus
