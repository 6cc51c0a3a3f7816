-- uses: priced_subscriptions
SELECT *,
       lag(plan) OVER history AS previous_plan,
       lag(status) OVER history AS previous_status,
       lag(mrr_amount) OVER history AS previous_mrr,
       CASE WHEN row_number() OVER history = 1 THEN 'new'
            WHEN ended AND NOT lag(ended) OVER history THEN 'churn'
            ELSE ['downgrade', 'unchanged', 'upgrade'][2 + sign(tier - lag(tier) OVER history)]
       END AS transition_type
FROM (
    SELECT *, status IN ('canceled', 'expired') AS ended,
           coalesce(list_position(['free', 'pro', 'pro_plus'], plan), 0) AS tier
    FROM priced_subscriptions
)
WINDOW history AS (
    PARTITION BY user_id ORDER BY created_at NULLS LAST, updated_at NULLS LAST, subscription_id
)
