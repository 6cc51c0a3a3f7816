-- uses: priced_subscriptions
SELECT DISTINCT ON (user_id)
       user_id, subscription_id, plan AS current_plan, billing_cycle, status, is_complimentary,
       current_period_end, status = 'active' AS is_active,
       status = 'active' AND NOT is_complimentary AND plan IN ('pro', 'pro_plus') AS is_paying,
       mrr_amount
FROM priced_subscriptions
ORDER BY user_id, status IS DISTINCT FROM 'active', current_period_end DESC NULLS LAST,
         updated_at DESC NULLS LAST, subscription_id
