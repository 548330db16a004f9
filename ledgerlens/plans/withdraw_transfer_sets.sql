-- Sizes of set operations between users who withdraw and users who transfer.
WITH l AS (SELECT DISTINCT user_id FROM transactions WHERE transaction_type = 'withdrawal'),
     r AS (SELECT DISTINCT user_id FROM transactions WHERE transaction_type = 'transfer')
SELECT 'intersection' AS set_name, CAST((SELECT COUNT(*) FROM (SELECT * FROM l INTERSECT SELECT * FROM r)) AS BIGINT) AS size
UNION ALL SELECT 'union', CAST((SELECT COUNT(*) FROM (SELECT * FROM l UNION SELECT * FROM r)) AS BIGINT)
UNION ALL SELECT 'left_only', CAST((SELECT COUNT(*) FROM (SELECT * FROM l EXCEPT SELECT * FROM r)) AS BIGINT)
UNION ALL SELECT 'symmetric_difference', CAST((SELECT COUNT(*) FROM (
    (SELECT * FROM l EXCEPT SELECT * FROM r) UNION (SELECT * FROM r EXCEPT SELECT * FROM l))) AS BIGINT)
