-- uses: int_subscriptions_current
SELECT user_id, mrr_amount, (current_period_end::DATE - DATE '2024-06-30')::INT AS days_left
FROM int_subscriptions_current
WHERE is_paying
