-- Users left-joined to their transactions with a strict high-value flag.
SELECT u.user_id, u.first_name, u.last_name, u.city, t.txn_id, t.txn_amount,
       COALESCE(t.txn_amount > 200, false) AS high_value
FROM users u LEFT JOIN transactions t ON u.user_id = t.user_id
