-- uses: stg_subscriptions
SELECT DISTINCT subscription_id, user_id, plan, is_complimentary
FROM stg_subscriptions
WHERE is_complimentary OR is_complimentary IS NULL
