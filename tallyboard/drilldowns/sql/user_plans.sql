-- uses: int_subscriptions_current
SELECT DISTINCT id AS user_id, ifnull(current_plan, 'free') AS current_plan, is_paying IS TRUE AS is_paying
FROM users LEFT JOIN int_subscriptions_current s ON s.user_id = id
