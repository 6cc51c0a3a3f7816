-- uses: stg_usage_events, stg_subscriptions
SELECT date_trunc('month', e.created_at)::DATE AS month_start, ifnull(s.plan, 'free') AS plan, feature,
       count(DISTINCT usage_event_id) AS event_count, count(DISTINCT e.user_id) AS user_count
FROM stg_usage_events e
ASOF LEFT JOIN (
    SELECT DISTINCT ON (user_id, created_at) user_id, created_at, plan
    FROM stg_subscriptions
    ORDER BY user_id, created_at, updated_at DESC NULLS FIRST, subscription_id DESC
) s ON s.user_id = e.user_id AND s.created_at <= e.created_at
WHERE e.user_id IS NOT NULL AND e.created_at IS NOT NULL
GROUP BY ALL
