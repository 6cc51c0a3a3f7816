-- uses: priced_subscriptions
SELECT subscription_id, plan, billing_cycle, status, is_complimentary, mrr_amount FROM priced_subscriptions
