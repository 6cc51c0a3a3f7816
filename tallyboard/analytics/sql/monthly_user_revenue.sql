-- uses: priced_subscriptions
-- Each user's revenue in every month from their first record through June 2024.
SELECT DISTINCT ON (m.user_id, month_start) m.user_id, month_start, ifnull(mrr_amount, 0) AS revenue
FROM (
    SELECT user_id,
           unnest(generate_series(date_trunc('month', min(created_at)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM priced_subscriptions GROUP BY user_id
) m
JOIN priced_subscriptions s ON s.user_id = m.user_id AND s.created_at < month_start + INTERVAL 1 MONTH
ORDER BY m.user_id, month_start, created_at DESC, updated_at DESC NULLS FIRST, subscription_id DESC
