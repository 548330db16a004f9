-- Parts with more than 20 in stock, valued at price times stock, largest first.
SELECT p_partkey, p_name, p_retailprice, p_size, p_retailprice * p_size AS total_value
FROM part WHERE p_size > 20 AND p_retailprice IS NOT NULL
ORDER BY total_value DESC, p_partkey
