-- uses: int_subscriptions_current
SELECT user_id, subscription_id, status, current_period_end, updated_at
FROM priced_subscriptions SEMI JOIN int_subscriptions_current USING (subscription_id)
