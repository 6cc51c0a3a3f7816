SELECT DISTINCT id AS subscription_id, user_id, plan, status
FROM subscriptions
WHERE plan IN ('pro', 'pro_plus') AND status NOT IN ('canceled', 'expired')
